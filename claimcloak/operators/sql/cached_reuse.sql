SELECT count(*) AS total_records,
       count(vtin) AS non_null_vtins,
       total_records - non_null_vtins AS null_vtins
FROM token_list
