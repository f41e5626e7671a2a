SELECT tin, end_month, count(DISTINCT bene_id) AS cnt_bene_id, count(DISTINCT clm_id) AS cnt_clm_id
FROM (SELECT DISTINCT date_trunc('month', clm_thru_dt)::DATE AS end_month FROM records)
JOIN records ON date_diff('month', clm_thru_dt, end_month) BETWEEN 0 AND 11
WHERE tin <> '000000000'
GROUP BY tin, end_month
HAVING cnt_bene_id > 10
