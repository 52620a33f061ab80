SELECT
    posted_date, job_count, entry_count, mid_count, mid_to_entry,
    (
        SELECT sum(mid_count) / nullif(sum(entry_count), 0)
        FROM tile_daily_by_seniority
        WHERE posted_date <> busiest.posted_date
    ) AS other_days_mid_to_entry
FROM (SELECT * FROM tile_daily_by_seniority ORDER BY job_count DESC, posted_date LIMIT 1) AS busiest
