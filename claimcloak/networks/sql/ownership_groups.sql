WITH RECURSIVE organisations AS (
    SELECT DISTINCT tin FROM organisation_records
),
owned AS (
    SELECT tax_num AS biller, owng_prvdr_tin_num AS owner
    FROM clinic_claims
    WHERE biller IN (SELECT tin FROM organisations) AND owner IN (SELECT tin FROM organisations)
    GROUP BY biller, owner
    HAVING count(DISTINCT clm_id) >= 3
),
links (a, b) AS (
    SELECT biller, owner FROM owned UNION ALL SELECT owner, biller FROM owned
),
reachable (tin, other) AS (
    SELECT tin, tin FROM organisations
    UNION
    SELECT tin, b FROM reachable JOIN links ON other = a
),
grouped AS (
    SELECT tin, min(other) AS group_tin, count(*) AS group_size FROM reachable GROUP BY tin
),
people AS (
    SELECT group_tin, count(DISTINCT bene_id) AS group_people
    FROM grouped
    JOIN records USING (tin)
    GROUP BY group_tin
)
SELECT tin, group_tin, group_size, group_people FROM grouped JOIN people USING (group_tin)
