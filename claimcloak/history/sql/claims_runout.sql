WITH judged AS (
    SELECT tin, bene_id, clm_id, wait_days,
           date_trunc('quarter', clm_thru_dt)::DATE AS quarter_start,
           load_ts::DATE <= last_day(quarter_start + INTERVAL 2 MONTH) + wait_days AS in_time
    FROM records, (VALUES (0), (30), (90), (180)) AS waits (wait_days)
    WHERE clm_thru_dt IS NOT NULL
),
sizes AS (
    SELECT quarter_start, wait_days, tin,
           count(DISTINCT bene_id) FILTER (in_time) AS people,
           count(DISTINCT bene_id) AS final_people
    FROM judged
    WHERE tin <> '000000000'
    GROUP BY ALL
)
SELECT quarter_start, wait_days,
       count(DISTINCT tin) FILTER (people > 10) AS listed_tins,
       count(DISTINCT clm_id) FILTER (in_time) AS claims,
       count(DISTINCT tin) FILTER (final_people > 10) AS final_tins,
       count(DISTINCT clm_id) AS final_claims
FROM judged
LEFT JOIN sizes USING (quarter_start, wait_days, tin)
GROUP BY quarter_start, wait_days
