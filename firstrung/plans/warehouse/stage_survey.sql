SELECT
    response_id, country, years_code_pro, main_branch,
    language_have_worked_with, webframe_have_worked_with,
    ai_select AS ai_use_currently,
    ai_sent AS ai_sentiment,
    ai_tool_currently_using AS ai_tools_used
FROM professionals
