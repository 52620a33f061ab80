-- The usable headers of the survey files.
SELECT file_name, survey_year, names FROM file_headers WHERE survey_year IS NOT NULL
