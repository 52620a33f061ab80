SELECT posted_date, seniority_category, job_count FROM mart_seniority_trends
