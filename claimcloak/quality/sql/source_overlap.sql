WITH ids (id_kind, id, table_name) AS (
    SELECT 'tin', tin, table_name FROM records
    UNION ALL SELECT 'bene_id', bene_id::VARCHAR, table_name FROM records
    UNION ALL SELECT 'clm_id', clm_id::VARCHAR, table_name FROM records
)
SELECT id_kind, in_carrier, in_facility, in_clinic, count(*) AS value_count
FROM (
    SELECT id_kind, id,
           bool_or(table_name = 'carrier_lines') AS in_carrier,
           bool_or(table_name = 'facility_claims') AS in_facility,
           bool_or(table_name = 'clinic_claims') AS in_clinic
    FROM ids
    WHERE id IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
