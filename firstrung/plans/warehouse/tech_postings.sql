-- The staged, dated postings with a tech title.
SELECT * FROM described_postings WHERE is_tech
