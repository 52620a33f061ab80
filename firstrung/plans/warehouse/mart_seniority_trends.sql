SELECT
    posted_date,
    year(posted_date) AS post_year,
    seniority_category,
    'linkedin_2023_2024' AS data_source,
    count(*) AS job_count,
    (sum(count(*)) OVER ())::BIGINT AS total_tech_jobs,
    round(1000000 * job_count / total_tech_jobs) / 10000 AS pct_of_total
FROM tech_postings
WHERE is_known
GROUP BY posted_date, seniority_category
