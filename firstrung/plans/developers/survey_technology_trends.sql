WITH shares AS (
    SELECT
        survey_year, kind, technology,
        count(*) AS users,
        100 * users / min(respondents) AS share_pct,
        (rank() OVER (PARTITION BY survey_year, kind ORDER BY users DESC))::INT AS place
    FROM (
        SELECT *, count(DISTINCT response_id) OVER (PARTITION BY survey_year, kind) AS respondents
        FROM named_technologies
    )
    GROUP BY survey_year, kind, technology
)
SELECT *
FROM shares
LEFT JOIN (
    SELECT survey_year + 1 AS survey_year, kind, technology, share_pct AS previous_share_pct
    FROM shares
) USING (survey_year, kind, technology)
