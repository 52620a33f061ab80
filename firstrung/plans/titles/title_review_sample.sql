SELECT
    title, verdict, row_count,
    count(*) OVER same_verdict / least(count(*) OVER same_verdict, 100) AS weight
FROM title_rule_verdicts
WINDOW same_verdict AS (PARTITION BY verdict)
QUALIFY row_number() OVER (PARTITION BY verdict ORDER BY sha256(title)) <= 100
