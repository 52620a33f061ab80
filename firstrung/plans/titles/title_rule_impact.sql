WITH matches AS (
    SELECT
        keyword, effect, family, title, is_tech_role,
        [other FOR other IN includes IF other <> keyword] <> []
            AND [other FOR other IN excludes IF other <> keyword] = [] AS is_tech_without
    FROM title_rules
    LEFT JOIN described_postings ON contains(lower(title), keyword)
)
SELECT
    keyword, effect, family,
    count(title) AS matched_rows,
    count(title) FILTER (is_tech_role) AS tech_rows,
    count(title) FILTER (is_tech_role <> is_tech_without) AS decisive_rows
FROM matches
GROUP BY ALL
