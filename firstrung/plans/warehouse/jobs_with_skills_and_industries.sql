SELECT
    job_id, company_name, job_title, posted_date, is_tech_role,
    ARRAY(
        SELECT DISTINCT skill_abr FROM job_skills
        WHERE job_id = posting.job_id AND skill_abr IS NOT NULL ORDER BY skill_abr
    ) AS skills,
    ARRAY(
        SELECT DISTINCT industry_id FROM job_industries
        WHERE job_id = posting.job_id AND industry_id IS NOT NULL ORDER BY industry_id
    ) AS industries
FROM described_postings AS posting
WHERE is_dated
