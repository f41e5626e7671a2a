SELECT vtin, cnt_bene_id, cnt_clm_id FROM token_list WHERE vtin IS NOT NULL
