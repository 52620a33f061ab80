SELECT
    company_name,
    (rank() OVER (ORDER BY count(*) FILTER (is_entry) DESC))::INT AS place,
    count(*) FILTER (is_entry) AS entry_postings,
    count(*) AS tech_postings,
    100 * entry_postings / sum(entry_postings) OVER () AS market_pct
FROM tech_postings
GROUP BY company_name
HAVING entry_postings > 0
QUALIFY place <= 25
