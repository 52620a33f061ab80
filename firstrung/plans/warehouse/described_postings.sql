-- Every row of postings with the business terms added.
SELECT * FROM described_versions WHERE update_id IS NULL
