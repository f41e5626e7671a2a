SELECT tin, vtin, summary.cnt_bene_id, summary.cnt_clm_id,
       CASE WHEN tin = '000000000' THEN 'sentinel'
            WHEN summary.cnt_bene_id <= 10 THEN 'too_small'
            WHEN vtin IS NULL THEN 'no_token'
            ELSE 'released' END AS outcome
FROM summary
LEFT JOIN token_list USING (tin)
