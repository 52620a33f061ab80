-- Every row of postings and of posting_updates with the business terms added.
-- Only the latter have an update_id.
SELECT
    *,
    title AS job_title,
    try_cast(round(applies) AS BIGINT) AS applicant_count,
    try_cast(round(views) AS BIGINT) AS listing_views,
    try_cast(round(remote_allowed) AS BIGINT) <> 0 AS is_remote,
    CASE WHEN round(original_listed_time) BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(round(original_listed_time)::BIGINT)
    END AS listed_at,
    listed_at::DATE AS posted_date,
    CASE WHEN round(expiry) BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(round(expiry)::BIGINT)::DATE
    END AS expiry_date,
    expiry_date - posted_date AS days_listed,
    CASE
        WHEN formatted_experience_level IN ('Entry level', 'Associate', 'Internship')
            THEN 'Entry Level'
        WHEN formatted_experience_level = 'Mid-Senior level' THEN 'Mid Level'
        WHEN formatted_experience_level IN ('Director', 'Executive') THEN 'Senior Level'
        ELSE 'Unknown'
    END AS seniority_category,
    seniority_category = 'Entry Level' AS is_entry,
    seniority_category <> 'Unknown' AS is_known,
    applicant_count >= 50 AS is_ghost,
    coalesce(len(includes) > 0 AND len(excludes) = 0, false) AS is_tech_role,
    title IS NOT NULL AND formatted_experience_level IS NOT NULL AS is_staged,
    is_staged AND posted_date IS NOT NULL AS is_dated,
    is_dated AND is_tech_role AS is_tech
FROM (SELECT * FROM postings UNION ALL BY NAME SELECT * FROM posting_updates)
LEFT JOIN title_hits USING (title)
