-- The survey rows of professional developers, with their answers interpreted.
SELECT
    *,
    CASE
        WHEN years_code_pro = 'Under 1' THEN 0
        WHEN years_code_pro = 'Over 50' THEN 51
        WHEN regexp_full_match(years_code_pro, '[0-9]{1,2}') THEN try_cast(years_code_pro AS INT)
    END AS coding_years,
    CASE
        WHEN coding_years IS NULL THEN 'unknown'
        WHEN coding_years <= 2 THEN '0-2'
        WHEN coding_years <= 5 THEN '3-5'
        WHEN coding_years <= 10 THEN '6-10'
        ELSE '11+'
    END AS experience_band,
    ai_select NOT IN ('', 'NA') AS answered_ai,
    ai_select = 'Yes' AS uses_ai
FROM survey_responses
WHERE main_branch = 'I am a developer by profession'
