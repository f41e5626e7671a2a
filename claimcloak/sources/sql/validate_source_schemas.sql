SELECT table_catalog, table_schema, table_name, id.column_name,
       id.column_name IN ('tax_num', 'owng_prvdr_tin_num') AS exact_name,
       id.data_type AS id_type,
       person.data_type AS bene_id_type,
       claim.data_type AS clm_id_type,
       coalesce(
           exact_name AND id_type = 'STRING' AND bene_id_type = 'BIGINT' AND clm_id_type = 'BIGINT',
           false
       ) AS usable
FROM catalog_columns AS id
LEFT JOIN (SELECT * FROM catalog_columns WHERE column_name = 'bene_id') AS person
    USING (table_catalog, table_schema, table_name)
LEFT JOIN (SELECT * FROM catalog_columns WHERE column_name = 'clm_id') AS claim
    USING (table_catalog, table_schema, table_name)
WHERE lower(id.column_name) IN ('tax_num', 'owng_prvdr_tin_num')
  AND regexp_full_match(id.column_name, '[A-Za-z_]+')
