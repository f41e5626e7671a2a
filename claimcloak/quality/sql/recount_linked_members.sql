WITH RECURSIVE links (a, b) AS (
    SELECT old_bene_id, new_bene_id FROM member_links WHERE old_bene_id <> new_bene_id
    UNION ALL
    SELECT new_bene_id, old_bene_id FROM member_links WHERE old_bene_id <> new_bene_id
),
reachable (bene_id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT bene_id, b FROM reachable JOIN links ON other = a
)
SELECT tin, cnt_bene_id,
       count(DISTINCT coalesce(person, bene_id)) AS cnt_persons,
       cnt_persons > 10 AS still_listed
FROM listed
JOIN records USING (tin)
LEFT JOIN (SELECT bene_id, min(other) AS person FROM reachable GROUP BY ALL) USING (bene_id)
GROUP BY tin, cnt_bene_id
