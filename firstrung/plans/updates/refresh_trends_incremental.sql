SELECT
    posted_date,
    seniority_category,
    count(*) FILTER (NOT is_after) AS previous_count,
    count(*) FILTER (is_after) AS job_count,
    bool_or(previous_count <> job_count) OVER (PARTITION BY posted_date) AS date_changed
FROM (
    SELECT *, false AS is_after FROM described_postings
    UNION ALL SELECT *, true FROM current_postings
)
WHERE is_tech AND is_known
GROUP BY posted_date, seniority_category
