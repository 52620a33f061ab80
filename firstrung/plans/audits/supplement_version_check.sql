WITH expected AS (
    SELECT unnest(['job_skills', 'job_industries']) AS supplement, job_id FROM postings
),
supplied AS (
    SELECT 'job_skills' AS supplement, job_id FROM job_skills
    UNION ALL SELECT 'job_industries', job_id FROM job_industries
)
SELECT supplement, job_id, problem, count(*) AS row_count
FROM (
    SELECT *, 'no_posting' AS problem FROM supplied ANTI JOIN expected USING (supplement, job_id)
    UNION ALL
    SELECT *, 'no_supplement' FROM expected ANTI JOIN supplied USING (supplement, job_id)
)
WHERE job_id IS NOT NULL
GROUP BY ALL
