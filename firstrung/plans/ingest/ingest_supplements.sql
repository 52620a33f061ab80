SELECT
    record_id,
    regexp_extract(file_name, '^job_(skills|industries)') AS dataset,
    CASE
        WHEN cells IS NULL OR has_line_break THEN 'malformed'
        WHEN len(cells) < 2 THEN 'short'
        WHEN is_bad_integer[1] OR (dataset = 'job_industries' AND is_bad_integer[2])
            THEN 'bad_number'
        ELSE 'loaded'
    END AS status,
    CASE WHEN status = 'loaded' THEN try_cast(cells[1] AS BIGINT) END AS job_id,
    CASE WHEN status = 'loaded' AND dataset = 'job_skills' THEN cells[2] END AS skill_abr,
    CASE WHEN status = 'loaded' AND dataset = 'job_industries'
        THEN try_cast(cells[2] AS BIGINT)
    END AS industry_id
FROM landed_records
WHERE source = 'supplement_csv' AND is_data AND dataset <> ''
