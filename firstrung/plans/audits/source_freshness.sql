WITH sources AS (
    SELECT 'postings' AS source, count(*) AS row_count, max(listed_at) AS newest
    FROM described_postings
    UNION ALL SELECT 'job_skills', count(*), NULL FROM job_skills
    UNION ALL SELECT 'job_industries', count(*), NULL FROM job_industries
    UNION ALL SELECT 'survey_responses', count(*), NULL FROM survey_responses
)
SELECT
    source,
    as_of,
    row_count,
    newest AT TIME ZONE 'UTC' AS newest_at,
    (epoch_ms(as_of) - epoch_ms(newest)) / 86400000 AS age_days,
    CASE
        WHEN source <> 'postings' THEN 'skipped'
        WHEN age_days IS NULL OR age_days > 500 THEN 'error'
        WHEN age_days > 400 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (SELECT *, unnest(['2025-01-01', '2025-07-01', '2026-01-01'])::DATE AS as_of FROM sources)
