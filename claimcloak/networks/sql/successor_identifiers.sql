WITH billed AS (
    SELECT * FROM organisation_records WHERE npi IS NOT NULL AND clm_thru_dt IS NOT NULL
),
lives AS (
    SELECT tin, min(clm_thru_dt) AS starts, max(clm_thru_dt) AS ends, count(DISTINCT npi) AS staff
    FROM billed
    GROUP BY tin
),
roster AS (
    SELECT DISTINCT tin, npi, starts, ends, staff FROM billed JOIN lives USING (tin)
),
candidates AS (
    SELECT ended.tin AS old_tin, started.tin AS new_tin,
           (started.starts - ended.ends)::INTEGER AS gap_days,
           count(*) AS shared_providers,
           ended.staff AS old_providers
    FROM roster AS ended
    JOIN roster AS started USING (npi)
    GROUP BY ALL
)
SELECT * FROM candidates
WHERE gap_days BETWEEN 1 AND 90 AND 2 * shared_providers >= old_providers
QUALIFY row_number() OVER (
    PARTITION BY old_tin ORDER BY shared_providers DESC, gap_days, new_tin
) = 1
