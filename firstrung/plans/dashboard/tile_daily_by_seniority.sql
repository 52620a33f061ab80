SELECT
    posted_date,
    count(*) FILTER (is_entry) AS entry_count,
    count(*) FILTER (seniority_category = 'Mid Level') AS mid_count,
    count(*) FILTER (seniority_category = 'Senior Level') AS senior_count,
    count(*) AS job_count,
    mid_count / nullif(entry_count, 0) AS mid_to_entry
FROM tech_postings
WHERE is_known
GROUP BY posted_date
