WITH releases AS (
    SELECT DISTINCT (date_trunc('quarter', load_ts) + INTERVAL 3 MONTH)::DATE AS release_date
    FROM records
)
SELECT tin, release_date,
       count(DISTINCT bene_id) FILTER (load_ts < release_date - INTERVAL 3 MONTH) AS previous_cnt,
       count(DISTINCT bene_id) AS cnt_bene_id,
       cnt_bene_id - previous_cnt AS new_people
FROM releases
JOIN records ON load_ts < release_date
WHERE tin <> '000000000'
GROUP BY tin, release_date
HAVING previous_cnt > 10 AND new_people BETWEEN 1 AND 10
