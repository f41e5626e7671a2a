WITH billed AS (
    SELECT DISTINCT npi, tin, clm_thru_dt AS service_day
    FROM organisation_records
    WHERE npi IS NOT NULL AND clm_thru_dt IS NOT NULL
),
declared AS (
    SELECT npi, ein AS tin, ein, begin_dt, end_dt
    FROM enrollments
    WHERE npi IS NOT NULL AND regexp_full_match(ein, '[0-9]{9}') AND ein <> '000000000'
)
SELECT npi, tin,
       count(DISTINCT service_day) AS service_days,
       count(DISTINCT service_day) FILTER (
           ein IS NOT NULL
           AND coalesce(service_day >= begin_dt, true)
           AND coalesce(service_day <= end_dt, true)
       ) AS covered_days,
       CASE WHEN service_days = 0 THEN 'unused'
            WHEN count(ein) = 0 THEN 'undeclared'
            WHEN covered_days = service_days THEN 'covered'
            ELSE 'gaps' END AS status
FROM billed
FULL JOIN declared USING (npi, tin)
GROUP BY npi, tin
