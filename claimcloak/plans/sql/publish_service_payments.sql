WITH lines AS (
    SELECT DISTINCT * EXCLUDE (load_ts)
    FROM carrier_lines
    WHERE service_cd IS NOT NULL
      AND regexp_full_match(tax_num, '[0-9]{9}') AND tax_num <> '000000000'
),
figures AS (
    SELECT tax_num AS tin, service_cd,
           count(DISTINCT bene_id) AS cnt_bene_id, count(*) AS line_count,
           sum(pmt_amt)::DECIMAL(22, 2) AS total_amt,
           (list(pmt_amt ORDER BY pmt_amt NULLS LAST))[(count(pmt_amt) + 1) // 2] AS median_amt
    FROM lines
    GROUP BY GROUPING SETS ((tax_num, service_cd), (service_cd))
)
SELECT vtin, own.* EXCLUDE (tin), overall.median_amt AS overall_median_amt
FROM figures AS own
JOIN token_list ON token_list.tin = own.tin
JOIN figures AS overall ON overall.tin IS NULL AND overall.service_cd = own.service_cd
WHERE own.cnt_bene_id > 10
