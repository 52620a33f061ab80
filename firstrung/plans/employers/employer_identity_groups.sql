WITH RECURSIVE aliases AS (
    SELECT DISTINCT company_id, nullif(trim(lower(company_name), ' '), '') AS name
    FROM postings
    WHERE company_id IS NOT NULL
),
reached AS (
    SELECT company_id, company_id AS origin FROM aliases
    UNION
    SELECT namesake.company_id, origin
    FROM reached
    JOIN aliases USING (company_id)
    JOIN aliases AS namesake USING (name)
    WHERE origin < namesake.company_id
)
SELECT
    company_id,
    group_id,
    count(*) OVER same_group AS group_size,
    (sum(count(applicant_count) FILTER (is_tech)) OVER same_group)::BIGINT AS group_eligible,
    (sum(count(*) FILTER (is_tech AND is_ghost)) OVER same_group)::BIGINT AS group_ghosts
FROM described_postings
JOIN (SELECT company_id, min(origin) AS group_id FROM reached GROUP BY ALL) USING (company_id)
GROUP BY company_id, group_id
WINDOW same_group AS (PARTITION BY group_id)
