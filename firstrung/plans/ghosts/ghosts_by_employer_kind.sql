SELECT
    CASE
        WHEN regexp_matches(lower(company_name), '(^|[^a-z])(placement|recruit|staffing|talent)')
            THEN 'agency'
        WHEN trim(company_name, ' ') <> '' THEN 'direct'
        ELSE 'unnamed'
    END AS employer_kind,
    count(DISTINCT [company_name]) AS companies,
    count(DISTINCT [company_name]) FILTER (only_ghosts) AS full_ghost_companies,
    count(*) AS eligible,
    count(*) FILTER (is_ghost) AS ghosts,
    100 * ghosts / eligible AS ghost_pct,
    100 * ghosts / nullif(sum(ghosts) OVER (), 0) AS pct_of_ghosts
FROM (
    SELECT *, count(*) OVER company >= 2 AND bool_and(is_ghost) OVER company AS only_ghosts
    FROM eligible_postings
    WINDOW company AS (PARTITION BY company_name)
)
GROUP BY employer_kind
