SELECT
    company_name, eligible, ghosts,
    100 * (centre - margin) AS lower_pct,
    100 * (centre + margin) AS upper_pct,
    ghosts > 0 AND centre - margin > (SELECT avg(is_ghost::INT) FROM eligible_postings)
        AS is_above_market
FROM (
    SELECT
        company_name,
        total_tech_postings AS eligible,
        ghost_posting_count AS ghosts,
        ghosts / eligible AS rate,
        1.96 ** 2 / eligible AS pull,
        (rate + pull / 2) / (1 + pull) AS centre,
        sqrt(pull * rate * (1 - rate) + pull ** 2 / 4) / (1 + pull) AS margin
    FROM mart_ghost_postings
)
