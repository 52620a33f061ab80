SELECT
    company_name,
    count(*) AS entry_level_postings,
    round(10 * sum(applicant_count) / count(*)) / 10 AS avg_applicants,
    round(10 * sum(days_listed) / count(days_listed)) / 10 AS avg_days_listed,
    count(*) FILTER (is_remote) AS remote_count,
    count(*) FILTER (is_remote IS NOT TRUE) AS onsite_count,
    round(1000 * remote_count / count(*)) / 10 AS remote_pct
FROM eligible_postings
WHERE is_entry
GROUP BY company_name
HAVING count(*) >= 2
