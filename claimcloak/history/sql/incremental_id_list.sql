SELECT tin, cnt_bene_id, cnt_clm_id,
       CASE WHEN count(DISTINCT bene_id) FILTER (load_ts < '2025-01-01') > 10 THEN 1
            WHEN count(DISTINCT bene_id) FILTER (load_ts < '2026-01-01') > 10 THEN 2
            ELSE 3 END AS listed_since
FROM listed
JOIN records USING (tin)
GROUP BY tin, cnt_bene_id, cnt_clm_id
