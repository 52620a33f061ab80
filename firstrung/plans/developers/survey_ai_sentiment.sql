SELECT
    survey_year,
    nullif(nullif(country, ''), 'NA') AS country,
    count(*) AS answered,
    count(*) FILTER (ai_sent IN ('Positive', 'Very positive')) AS positive,
    count(*) FILTER (ai_sent IN ('Negative', 'Very negative')) AS negative,
    100 * (positive - negative) / answered AS net_score,
    100 * sum(positive - negative) OVER same_year / sum(answered) OVER same_year AS year_net_score
FROM professionals
WHERE ai_sent NOT IN ('', 'NA')
GROUP BY 1, 2
WINDOW same_year AS (PARTITION BY survey_year)
