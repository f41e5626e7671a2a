SELECT table_name, column_name
FROM catalog_columns
WHERE table_catalog = 'extracts'
  AND table_schema = 'rif2025'
  AND column_name IN ('tax_num', 'owng_prvdr_tin_num')
