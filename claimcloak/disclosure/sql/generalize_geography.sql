WITH people AS (
    SELECT DISTINCT tin, bene_id, state_cd, county_cd
    FROM records
    LEFT JOIN members USING (bene_id)
    WHERE bene_id IS NOT NULL AND tin <> '000000000'
),
by_county AS (
    SELECT *,
           count(state_cd || county_cd) OVER (PARTITION BY tin, state_cd, county_cd) > 10
               AS in_county
    FROM people
),
by_state AS (
    SELECT *, count(state_cd) OVER (PARTITION BY tin, state_cd, in_county) > 10 AS in_state
    FROM by_county
)
SELECT tin,
       CASE WHEN in_county THEN 'county' WHEN in_state THEN 'state' ELSE 'rest' END AS geo_level,
       if(in_state, state_cd, '*') AS state_cd,
       if(in_county, county_cd, '*') AS county_cd,
       count(*) AS cnt_bene_id
FROM by_state
GROUP BY 1, 2, 3, 4
HAVING cnt_bene_id > 10
