SELECT
    first_seniority,
    latest_seniority,
    count(*) AS jobs,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY first_seniority) AS pct_of_first
FROM (
    SELECT
        first(seniority_category ORDER BY seen_at, update_id) AS first_seniority,
        last(seniority_category ORDER BY seen_at, update_id) AS latest_seniority
    FROM described_versions
    WHERE is_tech AND update_id IS NOT NULL
    GROUP BY job_id
    HAVING count(DISTINCT update_id) > 1
)
GROUP BY first_seniority, latest_seniority
