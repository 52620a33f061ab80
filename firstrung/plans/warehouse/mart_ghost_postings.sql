SELECT
    company_name,
    count(*) AS total_tech_postings,
    count(*) FILTER (is_ghost) AS ghost_posting_count,
    round(1000 * ghost_posting_count / count(*)) / 10 AS ghost_pct,
    round(10 * sum(applicant_count) / count(*)) / 10 AS avg_applicants,
    round(10 * sum(days_listed) / count(days_listed)) / 10 AS avg_days_listed
FROM eligible_postings
GROUP BY company_name
HAVING count(*) >= 2
