WITH yearly AS (
    SELECT tin, year(clm_thru_dt)::INTEGER AS service_year, count(DISTINCT bene_id) AS people
    FROM organisation_records
    WHERE clm_thru_dt IS NOT NULL
    GROUP BY ALL
    HAVING people > 10
)
SELECT tin, vtin,
       min(service_year) AS first_year,
       max(service_year) AS last_year,
       arg_max(people, service_year) AS cnt_bene_id
FROM yearly
JOIN token_list USING (tin)
GROUP BY tin, vtin
