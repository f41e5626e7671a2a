WITH releases AS (
    SELECT DISTINCT (date_trunc('quarter', load_ts) + INTERVAL 3 MONTH)::DATE AS valid_from
    FROM records
),
lists AS (
    SELECT tin, valid_from,
           count(DISTINCT bene_id) AS cnt_bene_id, count(DISTINCT clm_id) AS cnt_clm_id
    FROM releases
    JOIN records ON load_ts < valid_from
    WHERE tin <> '000000000'
    GROUP BY tin, valid_from
    HAVING cnt_bene_id > 10
)
SELECT tin, valid_from,
       lead(valid_from) OVER (PARTITION BY tin ORDER BY valid_from) AS valid_to,
       cnt_bene_id, cnt_clm_id
FROM (SELECT tin, cnt_bene_id, cnt_clm_id, min(valid_from) AS valid_from FROM lists GROUP BY ALL)
