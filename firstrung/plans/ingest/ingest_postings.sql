SELECT
    record_id,
    try_cast(cells[1] AS BIGINT) AS job_id,
    try_cast(cells[2] AS BIGINT) AS company_id,
    cells[3] AS company_name,
    cells[4] AS title,
    cells[5] AS formatted_experience_level,
    cells[6] AS formatted_work_type,
    try_cast(cells[7] AS DOUBLE) AS remote_allowed,
    cells[8] AS location,
    try_cast(cells[9] AS DOUBLE) AS applies,
    try_cast(cells[10] AS DOUBLE) AS views,
    cells[11] AS description,
    try_cast(cells[12] AS DOUBLE) AS original_listed_time,
    try_cast(cells[13] AS DOUBLE) AS expiry
FROM landed_records
WHERE source = 'postings_csv' AND is_data AND cells IS NOT NULL
    AND NOT list_contains(list_select(is_bad_integer, [1, 2]), true)
    AND NOT list_contains(list_select(is_bad_decimal, [7, 9, 10, 12, 13]), true)
