SELECT * FROM id_list ORDER BY tin
