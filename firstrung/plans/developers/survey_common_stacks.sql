WITH RECURSIVE tools AS (
    SELECT DISTINCT survey_year, response_id, uses_ai, technology
    FROM named_technologies
    WHERE kind <> 'ai_use'
),
stacks AS (
    SELECT
        *,
        technology AS stack,
        1 AS stack_size,
        count(DISTINCT (survey_year, response_id)) OVER () AS everyone
    FROM tools
    UNION ALL
    SELECT tools.*, stack || ';' || tools.technology, stack_size + 1, everyone
    FROM stacks
    JOIN tools USING (survey_year, response_id)
    WHERE stack_size < 4 AND tools.technology > stacks.technology
)
SELECT
    stack,
    stack_size,
    count(*) AS developers,
    100 * developers / everyone AS support_pct,
    count(*) FILTER (uses_ai) AS ai_users
FROM stacks
WHERE stack_size >= 2
GROUP BY stack, stack_size, everyone
HAVING 100 * developers >= 5 * everyone
