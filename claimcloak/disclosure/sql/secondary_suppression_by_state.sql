WITH cells AS (
    SELECT tin, coalesce(state_cd, 'unknown') AS state_cd, count(DISTINCT bene_id) AS people
    FROM listed
    JOIN records USING (tin)
    LEFT JOIN members USING (bene_id)
    WHERE bene_id IS NOT NULL
    GROUP BY ALL
),
choices AS (
    SELECT tin,
           sum(people) FILTER (people <= 10) AS small_total,
           first(state_cd ORDER BY people, state_cd) FILTER (people > 10) AS smallest_other
    FROM cells
    GROUP BY tin
)
SELECT tin, state_cd,
       CASE WHEN people <= 10 THEN 'primary'
            WHEN small_total <= 10 AND state_cd = smallest_other THEN 'secondary'
            ELSE 'shown' END AS status,
       if(status = 'shown', people, NULL) AS cnt_bene_id
FROM cells
JOIN choices USING (tin)
