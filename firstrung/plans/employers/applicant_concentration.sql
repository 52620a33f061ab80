-- In descending order, a total exceeds those after it and falls short of those before it.
WITH companies AS (
    SELECT
        seniority_category,
        sum(applicant_count) AS total,
        row_number() OVER (PARTITION BY seniority_category ORDER BY total DESC) AS place,
        count(*) OVER (PARTITION BY seniority_category) - place AS followers
    FROM tech_postings
    WHERE applicant_count >= 0
    GROUP BY seniority_category, company_name
)
SELECT
    seniority_category,
    count(*) AS companies,
    try_cast(sum(total) AS BIGINT) AS applicants,
    100 * sum(total) FILTER (place <= 10) / nullif(sum(total), 0) AS top10_pct,
    sum(total * (followers - (place - 1))) / nullif(count(*) * sum(total), 0) AS gini
FROM companies
GROUP BY seniority_category
