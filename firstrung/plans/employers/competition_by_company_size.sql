SELECT
    company_size,
    count(*) AS job_count,
    count(DISTINCT company_id) AS employers,
    count(*) FILTER (is_entry) AS entry_count,
    avg(applicant_count) FILTER (is_entry) AS entry_avg_applicants,
    100 * avg(is_ghost::INT) AS ghost_pct
FROM tech_postings
LEFT JOIN companies USING (company_id)
GROUP BY company_size
