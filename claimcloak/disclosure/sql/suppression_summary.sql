WITH judged AS (
    SELECT tin, bene_id,
           CASE WHEN tin = '000000000' THEN 'sentinel'
                WHEN cnt_bene_id <= 10 THEN 'too_small'
                WHEN NOT regexp_full_match(tin, '[0-9]{9}') THEN 'no_token'
                ELSE 'released' END AS outcome
    FROM records
    JOIN summary USING (tin)
),
covered AS (
    SELECT DISTINCT bene_id AS covered_id FROM judged WHERE outcome = 'released'
)
SELECT outcome,
       count(DISTINCT tin) AS tins,
       count(*) AS records,
       count(DISTINCT bene_id) AS people,
       count(DISTINCT bene_id) FILTER (covered_id IS NULL) AS people_lost
FROM judged
LEFT JOIN covered ON bene_id = covered_id
GROUP BY outcome
