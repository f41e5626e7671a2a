SELECT * FROM id_list ORDER BY cnt_bene_id DESC, tin
