SELECT * FROM token_list WHERE vtin IS NOT NULL ORDER BY cnt_bene_id DESC, tin LIMIT 10
