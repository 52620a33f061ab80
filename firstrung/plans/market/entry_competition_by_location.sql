SELECT
    location,
    count(*) AS entry_level_postings,
    count(DISTINCT company_name) AS employers,
    avg(applicant_count) AS avg_applicants,
    median(applicant_count::DOUBLE) AS median_applicants,
    100 * count(*) FILTER (is_remote) / count(*) AS remote_pct
FROM eligible_postings
WHERE is_entry
GROUP BY location
HAVING count(*) >= 2
