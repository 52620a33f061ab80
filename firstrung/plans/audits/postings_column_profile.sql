-- Adding zero turns -0.0 into 0.0.
WITH as_text AS (
    SELECT
        COLUMNS(['job_id', 'company_id'])::VARCHAR,
        (COLUMNS(['remote_allowed', 'applies', 'views', 'original_listed_time', 'expiry']) + 0.0)
            ::VARCHAR,
        COLUMNS('name|title|formatted|location|description')
    FROM postings
),
cells AS (
    SELECT * FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    column_name,
    count(cells.column_name) AS row_count,
    row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count,
    CASE WHEN is_text THEN count(*) FILTER (cell = '') END AS blank_count,
    CASE WHEN is_text THEN count(*) FILTER (cell <> trim(cell, ' ')) END AS padded_count,
    CASE WHEN is_text THEN max(length(cell)) END AS max_length
FROM (SELECT column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE postings))
LEFT JOIN cells USING (column_name)
GROUP BY column_name, is_text
