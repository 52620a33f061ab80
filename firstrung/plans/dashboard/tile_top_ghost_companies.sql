SELECT
    (row_number() OVER ranking)::INT AS place,
    company_name, total_tech_postings, ghost_posting_count, ghost_pct
FROM mart_ghost_postings
WINDOW ranking AS (ORDER BY ghost_pct DESC, total_tech_postings DESC, company_name NULLS LAST)
QUALIFY place <= 20
