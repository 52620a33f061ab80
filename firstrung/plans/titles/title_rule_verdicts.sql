SELECT
    title,
    count(*) AS row_count,
    coalesce(array_to_string(includes, '|'), '') AS include_hits,
    coalesce(array_to_string(excludes, '|'), '') AS exclude_hits,
    CASE WHEN includes = [] THEN 'no_match' WHEN excludes = [] THEN 'tech' ELSE 'excluded' END
        AS verdict
FROM postings
JOIN title_hits USING (title)
GROUP BY title, includes, excludes
