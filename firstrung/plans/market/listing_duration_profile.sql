SELECT
    seniority_category,
    days_listed,
    count(*) AS job_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY seniority_category) AS pct,
    (
        SELECT 100 * avg((others.days_listed >= own.days_listed)::INT)
        FROM tech_postings AS others
        WHERE others.seniority_category = own.seniority_category
    ) AS pct_at_least
FROM tech_postings AS own
GROUP BY seniority_category, days_listed
