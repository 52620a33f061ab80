SELECT
    job_id, job_title, company_name, location, seniority_category,
    applicant_count, posted_date, days_listed,
    is_ghost AS is_potential_ghost,
    (is_ghost AND days_listed >= 30) IS TRUE AS is_full_window_ghost
FROM eligible_postings
