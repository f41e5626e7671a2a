WITH sources_of_person AS (
    SELECT tin, bene_id, count(DISTINCT (table_name, column_name)) AS sources
    FROM records
    GROUP BY ALL
)
SELECT tin, table_name, column_name,
       count(*) AS records,
       count(DISTINCT bene_id) AS people,
       count(DISTINCT bene_id) FILTER (sources = 1) AS only_here,
       tin <> '000000000' AND cnt_bene_id > 10 AND cnt_bene_id - only_here <= 10 AS needed
FROM records
JOIN summary USING (tin)
LEFT JOIN sources_of_person USING (tin, bene_id)
GROUP BY tin, table_name, column_name, cnt_bene_id
