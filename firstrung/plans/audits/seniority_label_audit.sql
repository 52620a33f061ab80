SELECT
    formatted_experience_level AS seniority_level,
    CASE WHEN seniority_level IS NOT NULL THEN min(seniority_category) END AS seniority_category,
    count(*) AS row_count,
    100 * count(*) / (SELECT count(*) FROM postings) AS pct_of_rows,
    count(*) FILTER (is_tech_role) AS tech_title_rows
FROM described_postings
GROUP BY formatted_experience_level
