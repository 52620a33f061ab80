"""Tech-title rule review and normalization of job titles to canonical roles."""
