WITH contents AS (
    SELECT
        job_id,
        record_id IS NOT NULL AS is_new,
        {
            company: company_id,
            numbers: [remote_allowed, applies, views, original_listed_time, expiry],
            texts: [
                coalesce(cell, '') FOR cell IN [
                    company_name, title, formatted_experience_level, formatted_work_type,
                    location, description
                ]
            ]
        } AS content
    FROM (SELECT * FROM postings UNION ALL BY NAME SELECT * FROM ingest_postings)
    WHERE job_id IS NOT NULL
)
SELECT
    job_id,
    CASE
        WHEN bool_and(is_new) THEN 'added'
        WHEN NOT bool_or(is_new) THEN 'removed'
        WHEN count(DISTINCT content) = count(DISTINCT content) FILTER (is_new)
            AND count(DISTINCT content) = count(DISTINCT content) FILTER (NOT is_new)
            THEN 'unchanged'
        ELSE 'changed'
    END AS change,
    count(*) FILTER (NOT is_new) AS old_rows,
    count(*) FILTER (is_new) AS new_rows
FROM contents
GROUP BY job_id
