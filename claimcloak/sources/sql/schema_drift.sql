SELECT table_name, column_name,
       CASE WHEN old_type IS NULL THEN 'added'
            WHEN new_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change_kind,
       old_type, new_type,
       column_name IN ('tax_num', 'owng_prvdr_tin_num', 'bene_id', 'clm_id') AS affects_release
FROM (
    SELECT table_name, column_name,
           max(data_type) FILTER (table_schema = 'rif2024') AS old_type,
           max(data_type) FILTER (table_schema = 'rif2025') AS new_type
    FROM catalog_columns
    WHERE table_catalog = 'extracts'
    GROUP BY ALL
)
WHERE old_type IS DISTINCT FROM new_type
