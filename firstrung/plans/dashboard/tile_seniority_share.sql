SELECT
    seniority_category,
    count(*) AS job_count,
    round(1000 * count(*) / sum(count(*)) OVER ()) / 10 AS share_pct
FROM tech_postings
WHERE is_known
GROUP BY seniority_category
