SELECT
    record_id,
    try_cast(cells[list_position(names, 'company_id')] AS BIGINT) AS company_id,
    cells[list_position(names, 'name')] AS name,
    try_cast(cells[list_position(names, 'company_size')] AS INT) AS company_size,
    cells[list_position(names, 'country')] AS country,
    cells[list_position(names, 'city')] AS city
FROM landed_records
JOIN file_headers USING (source, file_name)
WHERE source = 'supplement_csv' AND starts_with(file_name, 'companies')
    AND is_data AND len(cells) >= len(names)
    AND company_id IS NOT NULL
    AND NOT is_bad_integer[list_position(names, 'company_id')]
    AND is_bad_integer[list_position(names, 'company_size')] IS NOT TRUE
    AND (company_size IS NOT NULL OR coalesce(cells[list_position(names, 'company_size')], '') = '')
QUALIFY record_id = max(record_id) OVER (PARTITION BY company_id)
