-- The usable header of each landed file, as column names.
SELECT
    source,
    file_name,
    survey_year,
    [regexp_replace(cell, '[^A-Za-z0-9]', '_', 'g') FOR cell IN cells] AS names
FROM landed_records
WHERE record_no = 1 AND record_text <> '' AND cells IS NOT NULL
