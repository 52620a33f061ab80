SELECT
    job_id,
    count(*) AS row_count,
    count(DISTINCT posting) AS distinct_rows,
    count(*) FILTER (is_tech) AS tech_rows,
    greatest(tech_rows - 1, 0) AS surplus_tech_rows
FROM described_postings AS posting
WHERE job_id IS NOT NULL
GROUP BY job_id
HAVING count(*) >= 2
