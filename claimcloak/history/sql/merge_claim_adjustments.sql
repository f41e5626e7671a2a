WITH latest_lines AS (
    SELECT * FROM carrier_lines
    WHERE clm_id IS NOT NULL AND line_num IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY clm_id, line_num
        ORDER BY load_ts DESC, tax_num DESC NULLS LAST, bene_id DESC NULLS LAST,
                 pmt_amt DESC NULLS LAST
    ) = 1
),
winners AS (
    SELECT * FROM claim_adjustments
    WHERE clm_id IS NOT NULL AND line_num IS NOT NULL AND action_cd IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY clm_id, line_num ORDER BY adj_ts DESC, adj_id DESC) = 1
)
SELECT clm_id, line_num, bene_id, tax_num, pmt_amt, 'original' AS origin
FROM latest_lines
ANTI JOIN winners USING (clm_id, line_num)
UNION ALL
SELECT clm_id, line_num, winners.bene_id, new_tax_num, winners.pmt_amt,
       if(latest_lines.load_ts IS NULL, 'inserted', 'updated')
FROM winners
LEFT JOIN latest_lines USING (clm_id, line_num)
WHERE action_cd = 'U'
