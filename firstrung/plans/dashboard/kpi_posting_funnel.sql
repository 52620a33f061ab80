SELECT
    count(*) AS raw_rows,
    count(*) FILTER (is_staged) AS staged,
    count(*) FILTER (is_dated) AS dated,
    count(*) FILTER (is_tech) AS tech,
    count(*) FILTER (is_tech AND is_known) AS tech_known,
    count(applicant_count) FILTER (is_tech) AS tech_with_applicants,
    count(applicant_count) FILTER (is_tech AND is_entry) AS entry_with_applicants
FROM described_postings
