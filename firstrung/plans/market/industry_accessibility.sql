SELECT
    industry_id,
    count(*) AS job_count,
    100 * avg(is_entry::INT) FILTER (is_known) AS entry_pct,
    count(applicant_count) AS eligible,
    100 * avg(is_ghost::INT) AS ghost_pct
FROM tech_postings
LEFT JOIN (SELECT DISTINCT * FROM job_industries WHERE industry_id IS NOT NULL) USING (job_id)
GROUP BY industry_id
