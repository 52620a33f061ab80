SELECT
    job_id, update_id, seen_at, company_name, job_title, applicant_count,
    (seen_at AT TIME ZONE 'UTC')::DATE - posted_date AS days_to_alert
FROM described_versions
WHERE update_id IS NOT NULL AND is_tech AND is_ghost
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY seen_at, update_id) = 1
