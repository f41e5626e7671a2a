SELECT tin,
       CASE WHEN replace(tin, ' ', '') = '' THEN 'blank'
            WHEN regexp_full_match(tin, '[0-9]+') THEN 'wrong_length'
            ELSE 'bad_character' END AS reason,
       cnt_bene_id, cnt_clm_id
FROM token_list
WHERE vtin IS NULL
