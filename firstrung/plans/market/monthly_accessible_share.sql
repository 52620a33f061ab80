WITH months AS (
    SELECT
        date_trunc('month', posted_date)::DATE AS post_month,
        count(*) AS job_count,
        count(*) FILTER (is_entry) AS entry_count,
        100 * entry_count / job_count AS entry_pct
    FROM tech_postings
    WHERE is_known
    GROUP BY post_month
)
SELECT months.*, months.entry_pct - earlier.entry_pct AS change_points
FROM months
LEFT JOIN months AS earlier ON last_day(earlier.post_month) + 1 = months.post_month
