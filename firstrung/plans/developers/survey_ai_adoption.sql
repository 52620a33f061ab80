SELECT
    survey_year,
    experience_band,
    count(*) AS respondents,
    count(*) FILTER (answered_ai) AS answered,
    count(*) FILTER (uses_ai) AS ai_users,
    100 * ai_users / nullif(answered, 0) AS adoption_pct
FROM professionals
GROUP BY survey_year, experience_band
