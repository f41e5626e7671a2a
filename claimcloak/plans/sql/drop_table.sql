SELECT unnest(['puf_tin_list', 'puf_vtin_list']) AS table_name, count(*) AS total_records
FROM listed
