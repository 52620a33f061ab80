WITH gaps AS (
    SELECT *, posted_date - lag(posted_date) OVER same_role AS gap
    FROM tech_postings
    WHERE job_id IS NOT NULL AND company_name <> ''
    WINDOW same_role AS (PARTITION BY company_name, job_title, location ORDER BY posted_date)
),
chained AS (
    SELECT *, count(*) FILTER (gap > 30) OVER same_role AS chain
    FROM gaps
    WINDOW same_role AS (PARTITION BY company_name, job_title, location ORDER BY posted_date)
)
SELECT
    company_name, job_title, location,
    min(posted_date) AS first_posted,
    max(posted_date) AS last_posted,
    count(DISTINCT job_id) AS job_ids,
    max(applicant_count) AS max_applicants
FROM chained
GROUP BY company_name, job_title, location, chain
HAVING job_ids >= 2
