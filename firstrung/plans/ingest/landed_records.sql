-- The records of all landed files, each with its cells; those are null if the quoting is broken.
SELECT
    *,
    record_no <> 1 AND record_text <> '' AS is_data,
    regexp_matches(record_text, '[\r\n]') AS has_line_break,
    CASE WHEN regexp_full_match(',' || record_text, '(,("([^"]|"")*"|[^",\r\n]*))+') THEN [
        if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(',' || record_text, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] END AS cells,
    [
        cell <> '' AND (NOT regexp_full_match(cell, '-?[0-9]+') OR try_cast(cell AS BIGINT) IS NULL)
        FOR cell IN cells
    ] AS is_bad_integer,
    [NOT regexp_full_match(cell, '(-?[0-9]+(\.[0-9]+)?)?') FOR cell IN cells] AS is_bad_decimal,
    CASE WHEN source = 'survey_csv'
        THEN try_cast(regexp_extract(file_name, '(?s)^survey_([0-9]{4}).*\.csv$', 1) AS INT)
    END AS survey_year
FROM (
    SELECT 'postings_csv' AS source, * FROM postings_csv
    UNION ALL SELECT 'supplement_csv', * FROM supplement_csv
    UNION ALL SELECT 'survey_csv', * FROM survey_csv
)
