SELECT
    (row_number() OVER (ORDER BY avg_applicants DESC, company_name NULLS LAST))::INT AS place,
    company_name, entry_level_postings, avg_applicants
FROM mart_entry_competition
QUALIFY place <= 20
