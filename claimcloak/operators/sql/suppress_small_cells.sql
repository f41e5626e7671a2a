SELECT * FROM summary WHERE cnt_bene_id > 10
