SELECT vtin, npi, specialty, state_cd,
       count(DISTINCT bene_id) AS cnt_bene_id, count(DISTINCT clm_id) AS cnt_clm_id
FROM organisation_records
JOIN (SELECT tin, vtin FROM token_list) USING (tin)
LEFT JOIN providers USING (npi)
WHERE npi IS NOT NULL
GROUP BY tin, vtin, npi, specialty, state_cd
HAVING cnt_bene_id > 10
