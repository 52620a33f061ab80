-- The pattern's second branch swallows all other digits, so that no mention starts inside a number.
WITH requirements AS (
    SELECT
        company_name,
        list_max([
            try_cast(years AS INT) FOR years IN regexp_extract_all(
                description, '([0-9]{1,2})(?:\+|-[0-9]+)? (?i:years of experience)|[0-9]+', 1
            )
        ]) AS required
    FROM tech_postings
    WHERE is_entry
)
SELECT
    company_name,
    count(*) AS entry_postings,
    count(required) AS stating_years,
    count(*) FILTER (required >= 3) AS inflated,
    100 * inflated / nullif(stating_years, 0) AS inflated_pct,
    avg(required) AS avg_required_years
FROM requirements
GROUP BY company_name
HAVING count(*) >= 2
