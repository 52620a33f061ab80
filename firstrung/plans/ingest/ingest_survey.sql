SELECT
    records.record_id,
    survey_year,
    try_cast(cells[list_position(names, 'ResponseId')] AS BIGINT) AS response_id,
    cells[list_position(names, 'Country')] AS country,
    cells[list_position(names, 'YearsCodePro')] AS years_code_pro,
    cells[list_position(names, 'MainBranch')] AS main_branch,
    cells[list_position(names, 'LanguageHaveWorkedWith')] AS language_have_worked_with,
    cells[list_position(names, 'WebframeHaveWorkedWith')] AS webframe_have_worked_with,
    cells[list_position(names, 'AISelect')] AS ai_select,
    cells[list_position(names, 'AISent')] AS ai_sent,
    cells[list_position(names, 'AIToolCurrently_Using')] AS ai_tool_currently_using
FROM landed_records AS records
JOIN survey_headers USING (file_name, survey_year)
WHERE is_data AND NOT has_line_break AND len(cells) >= len(names)
    AND is_bad_integer[list_position(names, 'ResponseId')] IS NOT TRUE
