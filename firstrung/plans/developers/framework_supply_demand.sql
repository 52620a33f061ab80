WITH named AS (
    SELECT response_id, technology AS framework
    FROM named_technologies
    WHERE kind = 'framework' AND survey_year = (SELECT max(survey_year) FROM professionals)
)
SELECT
    framework,
    developers,
    100 * developers / (SELECT count(DISTINCT response_id) FROM named) AS supply_pct,
    count(title) AS job_count,
    count(*) FILTER (is_entry) AS entry_count,
    100 * job_count / (SELECT nullif(count(*), 0) FROM tech_postings) AS demand_pct
FROM (SELECT framework, count(*) AS developers FROM named GROUP BY framework)
LEFT JOIN tech_postings
    ON contains(lower(title), lower(framework)) OR contains(lower(description), lower(framework))
GROUP BY framework, developers
