-- Every distinct title of postings and their updates, with the keywords that it contains.
SELECT
    title,
    coalesce(list(keyword ORDER BY keyword) FILTER (effect = 'include'), []) AS includes,
    coalesce(list(keyword ORDER BY keyword) FILTER (effect = 'exclude'), []) AS excludes
FROM (SELECT title FROM postings UNION SELECT title FROM posting_updates)
LEFT JOIN title_rules ON contains(lower(title), keyword)
GROUP BY title
