SELECT
    seniority_category,
    count(*) AS jobs,
    count(*) FILTER (counts[1] < 50 AND counts[-1] >= 50) AS turned_ghost,
    (sum(counts[-1]) - sum(counts[1])) / sum(days_watched) AS applicants_per_day
FROM (
    SELECT
        last(seniority_category ORDER BY seen_at, update_id) AS seniority_category,
        list(applicant_count ORDER BY seen_at, update_id) AS counts,
        (epoch_us(max(seen_at)) - epoch_us(min(seen_at))) / 86400000000 AS days_watched
    FROM described_versions
    WHERE update_id IS NOT NULL AND is_tech AND applicant_count IS NOT NULL
    GROUP BY job_id
)
WHERE days_watched > 0
GROUP BY seniority_category
