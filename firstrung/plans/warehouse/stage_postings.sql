SELECT
    job_id, company_id, company_name, job_title,
    formatted_experience_level AS seniority_level,
    formatted_work_type AS work_type,
    is_remote, location, applicant_count, listing_views,
    description AS job_description,
    posted_date, expiry_date,
    'linkedin_2023_2024' AS data_source,
    year(posted_date) AS post_year,
    is_tech_role, seniority_category
FROM described_postings
WHERE is_staged
