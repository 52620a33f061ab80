-- The described postings after every updated job has given way to its latest version.
SELECT *
FROM described_postings
ANTI JOIN posting_updates USING (job_id)
UNION ALL
SELECT *
FROM described_versions
WHERE update_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seen_at DESC, update_id DESC) = 1
