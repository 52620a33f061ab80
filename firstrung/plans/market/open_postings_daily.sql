WITH listings AS (
    SELECT seniority_category, posted_date, expiry_date FROM tech_postings WHERE days_listed > 0
)
SELECT
    seniority_category,
    activity_date,
    count(*) FILTER (posted_date = activity_date) AS opened,
    count(*) FILTER (expiry_date = activity_date) AS expired,
    count(*) FILTER (posted_date <= activity_date AND activity_date < expiry_date) AS open_postings
FROM (
    SELECT DISTINCT seniority_category, unnest([posted_date, expiry_date]) AS activity_date
    FROM listings
)
JOIN listings USING (seniority_category)
GROUP BY ALL
