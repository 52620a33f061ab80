SELECT
    ghosts.company_name, total_tech_postings, ghost_pct, entry_level_postings,
    entry.avg_applicants AS entry_avg_applicants,
    100 * (rank() OVER (ORDER BY ghost_pct) - 1) / count(*) OVER () AS ghost_percentile
FROM mart_ghost_postings AS ghosts
LEFT JOIN mart_entry_competition AS entry
    ON ghosts.company_name IS NOT DISTINCT FROM entry.company_name
