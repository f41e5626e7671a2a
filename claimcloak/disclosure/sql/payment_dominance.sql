WITH nets AS (
    SELECT tax_num AS tin, sum(pmt_amt) AS net
    FROM (SELECT DISTINCT * EXCLUDE (load_ts) FROM carrier_lines)
    WHERE tax_num <> '000000000' AND bene_id IS NOT NULL
    GROUP BY tax_num, bene_id
    HAVING net > 0
)
SELECT tin,
       count(*) AS contributors,
       sum(net)::DECIMAL(22, 2) AS total_amt,
       (sum(net) FILTER (place <= 2))::DECIMAL(22, 2) AS top_two_amt,
       4 * top_two_amt > 3 * total_amt AS dominated
FROM (SELECT *, row_number() OVER (PARTITION BY tin ORDER BY net DESC) AS place FROM nets)
GROUP BY tin
HAVING contributors > 10
