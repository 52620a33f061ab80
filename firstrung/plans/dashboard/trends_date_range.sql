SELECT
    seniority_category,
    count(*) AS job_count,
    count(DISTINCT posted_date) AS active_days,
    100 * count(*) / sum(count(*)) OVER () AS pct_of_range,
    100 * count(*) / (SELECT count(*) FROM tech_postings WHERE is_known) AS pct_of_total
FROM tech_postings
WHERE is_known AND posted_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
GROUP BY seniority_category
