WITH winners AS (
    SELECT * FROM claim_adjustments
    WHERE clm_id IS NOT NULL AND line_num IS NOT NULL AND action_cd IN ('U', 'D')
    QUALIFY row_number() OVER (PARTITION BY clm_id, line_num ORDER BY adj_ts DESC, adj_id DESC) = 1
),
adjusted AS (
    SELECT tin, bene_id FROM records WHERE table_name <> 'carrier_lines'
    UNION ALL
    SELECT tax_num, bene_id FROM carrier_lines ANTI JOIN winners USING (clm_id, line_num)
    UNION ALL
    SELECT new_tax_num, bene_id FROM winners WHERE action_cd = 'U'
),
compared AS (
    SELECT tin, coalesce(cnt_bene_id, 0) AS cnt_before, coalesce(people, 0) AS cnt_after
    FROM summary
    FULL JOIN (SELECT tin, count(DISTINCT bene_id) AS people FROM adjusted GROUP BY tin) USING (tin)
)
SELECT tin,
       CASE WHEN cnt_after <= 10 THEN 'withdrawn'
            WHEN cnt_before <= 10 THEN 'added'
            ELSE 'recounted' END AS change_kind,
       cnt_before, cnt_after
FROM compared
WHERE tin <> '000000000' AND cnt_before <> cnt_after AND greatest(cnt_before, cnt_after) > 10
