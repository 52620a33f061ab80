-- One row per professional, list question and distinct entry of the answer.
SELECT DISTINCT survey_year, response_id, answered_ai, uses_ai, kind, trim(piece, ' ') AS technology
FROM (
    SELECT *, 'language' AS kind, unnest(string_split(language_have_worked_with, ';')) AS piece
    FROM professionals
    UNION ALL
    SELECT *, 'framework', unnest(string_split(webframe_have_worked_with, ';')) FROM professionals
    UNION ALL
    SELECT *, 'ai_use', unnest(string_split(ai_tool_currently_using, ';')) FROM professionals
)
WHERE technology NOT IN ('', 'NA')
