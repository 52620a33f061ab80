SELECT
    'stage_postings' AS model,
    'staging' AS layer,
    count(*) AS row_count,
    NULL::BIGINT AS postings_covered
FROM stage_postings
UNION ALL
SELECT 'stage_job_skills', 'staging', count(*), NULL FROM stage_job_skills
UNION ALL
SELECT 'stage_survey', 'staging', count(*), NULL FROM stage_survey
UNION ALL
SELECT 'jobs_unified', 'intermediate', count(*), NULL FROM jobs_unified
UNION ALL
SELECT 'mart_seniority_trends', 'mart', count(*), coalesce(sum(job_count), 0)::BIGINT
FROM mart_seniority_trends
UNION ALL
SELECT 'mart_ghost_postings', 'mart', count(*), coalesce(sum(total_tech_postings), 0)::BIGINT
FROM mart_ghost_postings
UNION ALL
SELECT 'mart_entry_competition', 'mart', count(*), coalesce(sum(entry_level_postings), 0)::BIGINT
FROM mart_entry_competition
