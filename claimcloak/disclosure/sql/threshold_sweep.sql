SELECT threshold,
       count(DISTINCT tin) AS tins,
       count(DISTINCT bene_id) AS people,
       count(DISTINCT clm_id) AS claims
FROM (VALUES (0), (5), (10), (20), (50), (100)) AS levels (threshold)
LEFT JOIN (SELECT * FROM records JOIN summary USING (tin) WHERE tin <> '000000000')
    ON cnt_bene_id > threshold
GROUP BY threshold
