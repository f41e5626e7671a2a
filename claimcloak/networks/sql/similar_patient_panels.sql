WITH panels AS (
    SELECT DISTINCT tin, bene_id, cnt_bene_id FROM records JOIN listed USING (tin)
)
SELECT a.tin AS tin_a, b.tin AS tin_b,
       count(*) / (a.cnt_bene_id + b.cnt_bene_id - count(*)) AS similarity
FROM panels AS a
JOIN panels AS b ON a.bene_id = b.bene_id AND a.tin < b.tin
GROUP BY a.tin, b.tin, a.cnt_bene_id, b.cnt_bene_id
HAVING similarity >= 0.5
