SELECT * RENAME (skill_abr AS skill_id) FROM job_skills WHERE COLUMNS(*) IS NOT NULL
