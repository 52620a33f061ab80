SELECT
    company_name,
    count(*) AS total_tech_postings,
    min(applicant_count) AS min_applicants,
    round(10 * sum(applicant_count) / count(*)) / 10 AS avg_applicants
FROM eligible_postings
GROUP BY company_name
HAVING count(*) >= 2 AND bool_and(is_ghost)
