SELECT clm_id,
       count(DISTINCT bene_id) AS cnt_bene_id,
       count(DISTINCT tin) AS cnt_tin,
       count(*) FILTER (table_name <> 'clinic_claims' OR column_name = 'tax_num') AS row_count
FROM claim_values
WHERE clm_id IS NOT NULL
GROUP BY clm_id
HAVING cnt_bene_id > 1
