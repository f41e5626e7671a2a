WITH panels AS (
    SELECT DISTINCT tin, bene_id, cnt_bene_id FROM organisation_records JOIN summary USING (tin)
)
SELECT a.tin AS tin_a, b.tin AS tin_b, count(*) AS shared_people,
       a.cnt_bene_id AS people_a, b.cnt_bene_id AS people_b
FROM panels AS a
JOIN panels AS b ON a.bene_id = b.bene_id AND a.tin < b.tin
GROUP BY ALL
HAVING shared_people > 10
