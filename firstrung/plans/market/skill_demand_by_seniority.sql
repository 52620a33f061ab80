WITH known AS (SELECT job_id, is_entry FROM tech_postings WHERE is_known),
skills AS (
    SELECT
        skill_abr AS skill_id,
        count(*) FILTER (is_entry) AS entry_postings,
        count(*) FILTER (NOT is_entry) AS experienced_postings,
        100 * entry_postings / (SELECT nullif(count(*), 0) FROM known WHERE is_entry) AS entry_pct,
        100 * experienced_postings / (SELECT nullif(count(*), 0) FROM known WHERE NOT is_entry)
            AS experienced_pct
    FROM known
    JOIN (SELECT DISTINCT * FROM job_skills WHERE skill_abr IS NOT NULL) USING (job_id)
    GROUP BY skill_abr
)
SELECT *, entry_pct / nullif(experienced_pct, 0) AS entry_ratio FROM skills
