SELECT
    job_id, company_id, company_name, title, formatted_experience_level, formatted_work_type,
    remote_allowed, location, applies, views, description, original_listed_time, expiry, update_id
FROM current_postings
