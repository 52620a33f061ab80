WITH toolboxes AS (
    SELECT survey_year, response_id, list(DISTINCT technology) AS toolbox
    FROM named_technologies
    WHERE kind <> 'ai_use'
    GROUP BY ALL
), vocabulary AS (
    SELECT DISTINCT unnest(toolbox) AS technology FROM toolboxes
), numbered AS (
    SELECT
        row_number() OVER () AS number,
        is_entry,
        concat_ws(';', title, description) AS text,
        coalesce(list_max([
            try_cast(years AS INT) FOR years IN regexp_extract_all(
                description, '([0-9]{1,2})(?:\+|-[0-9]+)? (?i:years of experience)|[0-9]+', 1
            )
        ]), 0) AS required
    FROM tech_postings
), stacks AS (
    SELECT number, is_entry, required, list(technology) AS stack
    FROM numbered JOIN vocabulary ON contains(text, technology)
    WHERE regexp_matches(
        text, '(^|[^A-Za-z0-9+#])' || regexp_escape(technology) || '($|[^A-Za-z0-9+#])'
    )
    GROUP BY ALL
)
SELECT
    survey_year,
    response_id,
    coding_years AS years_pro,
    count(stack) AS stack_matches,
    count(stack) FILTER (required <= coalesce(coding_years, 0)) AS reachable,
    count(stack) FILTER (required <= coalesce(coding_years, 0) AND is_entry) AS entry_reachable
FROM professionals
LEFT JOIN toolboxes USING (survey_year, response_id)
LEFT JOIN stacks ON list_has_all(toolbox, stack)
GROUP BY survey_year, response_id, coding_years
