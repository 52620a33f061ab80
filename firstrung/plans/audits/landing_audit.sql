SELECT
    source,
    file_name,
    bool_or(record_no = 1) AS has_header,
    count(*) FILTER (is_data) AS data_records,
    sum(len(string_split(record_text, chr(10))))::BIGINT AS physical_lines,
    sum(strlen(record_text) + 1)::BIGINT AS size_bytes,
    greatest(max(record_no), 0) - count(DISTINCT record_no) FILTER (record_no > 0)
        AS missing_records,
    CASE
        WHEN NOT has_header THEN 'no_header'
        WHEN data_records = 0 THEN 'empty'
        WHEN missing_records > 0 THEN 'gaps'
        ELSE 'ok'
    END AS status
FROM landed_records
GROUP BY source, file_name
