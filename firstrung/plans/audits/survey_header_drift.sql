WITH placed AS (
    SELECT survey_year, column_name, list_position(names, column_name) AS place
    FROM (
        SELECT *, unnest(list_distinct(flatten(list(names) OVER ()))) AS column_name
        FROM survey_headers
    )
)
SELECT
    survey_year,
    column_name,
    count(*) AS files,
    count(place) AS files_with_column,
    min(place) AS min_position,
    max(place) AS max_position,
    column_name NOT IN (SELECT column_name FROM placed WHERE place IS NULL) AS in_all_years
FROM placed
GROUP BY survey_year, column_name
