SELECT
    family,
    count(*) AS job_count,
    count(*) FILTER (is_known) AS known_count,
    count(*) FILTER (is_entry) AS entry_count,
    100 * entry_count / nullif(known_count, 0) AS entry_pct,
    avg(applicant_count) FILTER (is_entry) AS entry_avg_applicants
FROM tech_postings
JOIN (
    SELECT DISTINCT title, family
    FROM (SELECT title, unnest(includes) AS keyword FROM title_hits)
    JOIN title_rules USING (keyword)
) USING (title)
GROUP BY family
