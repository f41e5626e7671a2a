SELECT tin, cnt_bene_id,
       count(DISTINCT members.bene_id) AS known_people,
       known_people <= 10 AS at_risk
FROM listed
JOIN records USING (tin)
LEFT JOIN members ON members.bene_id = records.bene_id
GROUP BY tin, cnt_bene_id
