SELECT tin, printf('V%019d', token_number % 1000000000000) AS vtin, cnt_bene_id, cnt_clm_id
FROM listed
LEFT JOIN (SELECT tin, token_number FROM listed_tokens WHERE secret = 'other-key') USING (tin)
