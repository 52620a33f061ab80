-- The tech postings whose applicants are known.
SELECT * FROM tech_postings WHERE applicant_count IS NOT NULL
