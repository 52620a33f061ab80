WITH settings AS (
    SELECT min_applicants, unnest([0, 30, 60]) AS min_days
    FROM (SELECT unnest([10, 25, 50, 100, 200]) AS min_applicants)
),
companies AS (
    SELECT min_applicants, min_days, eligible, count(applicant_count) AS hits
    FROM settings
    LEFT JOIN (
        SELECT *, count(*) OVER (PARTITION BY company_name) AS eligible FROM eligible_postings
    ) ON applicant_count >= min_applicants AND (min_days = 0 OR days_listed >= min_days)
    GROUP BY min_applicants, min_days, company_name, eligible
)
SELECT
    min_applicants,
    min_days,
    sum(hits)::BIGINT AS flagged,
    100 * flagged / (SELECT nullif(count(*), 0) FROM eligible_postings) AS flagged_pct,
    count(*) FILTER (eligible >= 2) AS companies_flagged,
    count(*) FILTER (eligible >= 2 AND hits = eligible) AS companies_all_flagged
FROM companies
GROUP BY min_applicants, min_days
