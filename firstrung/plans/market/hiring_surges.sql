SELECT
    today.posted_date,
    today.job_count,
    100 * today.entry_count / today.job_count AS entry_pct,
    coalesce(sum(earlier.job_count), 0) / 28 AS baseline,
    100 * sum(earlier.entry_count) / sum(earlier.job_count) AS baseline_entry_pct,
    count(earlier.job_count) >= 14 AND 28 * today.job_count >= 3 * sum(earlier.job_count)
        AS is_surge
FROM tile_daily_by_seniority AS today
LEFT JOIN tile_daily_by_seniority AS earlier
    ON today.posted_date - earlier.posted_date BETWEEN 1 AND 28
GROUP BY today.posted_date, today.job_count, today.entry_count
