SELECT tin, period, count(DISTINCT bene_id) AS cnt_bene_id, count(DISTINCT clm_id) AS cnt_clm_id
FROM (
    SELECT *,
           unnest([
               year(clm_thru_dt) || '-Q' || quarter(clm_thru_dt), year(clm_thru_dt)::VARCHAR, 'all'
           ]) AS period
    FROM records
)
WHERE period IS NOT NULL AND tin <> '000000000'
GROUP BY tin, period
HAVING cnt_bene_id > 10
