SELECT 'x_tin_list' AS table_name, count(*) AS total_records FROM summary
UNION ALL
SELECT 'puf_tin_list', count(*) FROM id_list
UNION ALL
SELECT 'puf_vtin_list', count(*) FROM token_list
