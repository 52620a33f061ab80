SELECT
    grouping(seniority_category, work_type, is_remote)::INT AS rolled_up,
    seniority_category, work_type, is_remote,
    count(*) AS job_count,
    count(applicant_count) AS with_applicants,
    count(*) FILTER (is_ghost) AS ghost_count,
    avg(applicant_count) AS avg_applicants,
    sum(applicant_count) FILTER (is_viewed) / sum(listing_views) FILTER (is_viewed)
        AS applicants_per_view
FROM (
    SELECT
        * REPLACE (is_remote IS TRUE AS is_remote),
        formatted_work_type AS work_type,
        applicant_count IS NOT NULL AND listing_views > 0 AS is_viewed
    FROM tech_postings
)
GROUP BY CUBE (seniority_category, work_type, is_remote)
HAVING count(*) > 0
