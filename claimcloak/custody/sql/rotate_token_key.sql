SELECT token_list.vtin AS old_vtin, listed_tokens.vtin AS new_vtin, cnt_bene_id, cnt_clm_id
FROM token_list
JOIN listed_tokens USING (tin)
WHERE secret = 'other-key'
