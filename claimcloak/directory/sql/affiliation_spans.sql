WITH service_days AS (
    SELECT DISTINCT npi, tin, clm_thru_dt AS service_day
    FROM organisation_records
    WHERE npi IS NOT NULL AND clm_thru_dt IS NOT NULL
),
starts AS (
    SELECT npi, tin, service_day AS first_dt
    FROM service_days
    QUALIFY coalesce(
        service_day - lag(service_day) OVER (PARTITION BY npi, tin ORDER BY service_day) > 90, true
    )
)
SELECT starts.npi, starts.tin, first_dt,
       max(clm_thru_dt) AS last_dt,
       count(DISTINCT clm_thru_dt) AS service_days,
       count(DISTINCT bene_id) AS cnt_bene_id
FROM organisation_records AS billed
ASOF JOIN starts ON billed.npi = starts.npi AND billed.tin = starts.tin AND clm_thru_dt >= first_dt
GROUP BY ALL
