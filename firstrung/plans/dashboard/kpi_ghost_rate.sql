SELECT
    count(*) AS eligible_postings,
    count(*) FILTER (is_ghost) AS ghost_postings,
    round(1000 * ghost_postings / nullif(count(*), 0)) / 10 AS ghost_pct,
    count(*) FILTER (in_mart) AS eligible_in_mart,
    count(*) FILTER (in_mart AND is_ghost) AS ghosts_in_mart
FROM (
    SELECT is_ghost, count(*) OVER (PARTITION BY company_name) >= 2 AS in_mart
    FROM eligible_postings
)
