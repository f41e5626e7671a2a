WITH claim_rows (source_table, clm_id, bene_id, clm_thru_dt, biller, owner) AS (
    SELECT 'carrier_lines', clm_id, bene_id, clm_thru_dt, tax_num, NULL FROM carrier_lines
    UNION ALL
    SELECT 'facility_claims', clm_id, bene_id, clm_thru_dt, NULL, owng_prvdr_tin_num
    FROM facility_claims
    UNION ALL
    SELECT 'clinic_claims', clm_id, bene_id, clm_thru_dt, tax_num, owng_prvdr_tin_num
    FROM clinic_claims
)
SELECT source_table, clm_id, bene_id, clm_thru_dt,
       billers.vtin AS billing_vtin, owners.vtin AS owner_vtin
FROM claim_rows
LEFT JOIN token_list AS billers ON biller = billers.tin
LEFT JOIN token_list AS owners ON owner = owners.tin
