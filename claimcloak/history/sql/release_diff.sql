WITH yearly AS (
    SELECT tin, year(clm_thru_dt) AS service_year,
           count(DISTINCT bene_id) AS people, count(DISTINCT clm_id) AS claims
    FROM records
    WHERE tin <> '000000000'
    GROUP BY ALL
    HAVING people > 10
)
SELECT tin,
       CASE WHEN earlier.people IS NULL THEN 'added'
            WHEN later.people IS NULL THEN 'dropped'
            WHEN earlier.people = later.people AND earlier.claims = later.claims THEN 'same'
            ELSE 'changed' END AS change_kind,
       earlier.people AS old_people, earlier.claims AS old_claims,
       later.people AS new_people, later.claims AS new_claims
FROM (SELECT * FROM yearly WHERE service_year = 2024) AS earlier
FULL JOIN (SELECT * FROM yearly WHERE service_year = 2025) AS later USING (tin)
