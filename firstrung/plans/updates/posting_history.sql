-- Within a run, a version's number in its job and its number among equal versions rise in step.
WITH versions AS (
    SELECT job_id, seen_at, title, formatted_experience_level, company_name, expiry_date,
        applicant_count
    FROM described_versions
    WHERE update_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY job_id, seen_at ORDER BY update_id DESC) = 1
),
runs AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY job_id ORDER BY seen_at) - row_number() OVER (
            PARTITION BY job_id, title, formatted_experience_level, company_name, expiry_date
            ORDER BY seen_at
        ) AS run
    FROM versions
)
SELECT
    job_id,
    min(seen_at) AS valid_from,
    lead(valid_from) OVER (PARTITION BY job_id ORDER BY valid_from) AS valid_to,
    title, formatted_experience_level, company_name, expiry_date,
    count(*) AS versions,
    last(applicant_count ORDER BY seen_at) AS applicant_count
FROM runs
GROUP BY job_id, title, formatted_experience_level, company_name, expiry_date, run
