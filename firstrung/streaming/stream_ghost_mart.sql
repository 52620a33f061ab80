SELECT
    company_name,
    count(*) AS total_tech_postings,
    count(*) FILTER (is_ghost) AS ghost_posting_count,
    round(1000 * ghost_posting_count / count(*)) / 10 AS ghost_pct,
    round(10 * sum(applicant_count) / count(*)) / 10 AS avg_applicants
FROM current_postings
WHERE is_tech AND applicant_count IS NOT NULL
GROUP BY company_name
HAVING count(*) >= 2
