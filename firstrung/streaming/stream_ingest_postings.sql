SELECT
    file_name,
    count(loaded.record_id) AS accepted,
    count(*) FILTER (is_data) - accepted AS rejected,
    count(*) FILTER (NOT is_data) AS skipped,
    epoch_ms(
        (max(listed) FILTER (listed BETWEEN -62135596800000 AND 253402300799999))::BIGINT
    )::DATE AS newest_posted_date
FROM landed_records
LEFT JOIN (SELECT record_id, round(original_listed_time) AS listed FROM ingest_postings) AS loaded
    USING (record_id)
WHERE source = 'postings_csv'
GROUP BY file_name
