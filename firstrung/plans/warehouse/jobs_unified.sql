SELECT
    *,
    (SELECT count(skill_abr) FROM job_skills WHERE job_id = staged.job_id) AS skill_count,
    expiry_date - posted_date AS days_listed
FROM stage_postings AS staged
WHERE posted_date IS NOT NULL
