-- Each run of digits is put in brackets, so that a pattern can ask for whole runs.
WITH bracketed AS (
    SELECT clm_id, regexp_replace(remarks, '([0-9]+)', '<\1>', 'g') AS remarks FROM facility_claims
),
written AS (
    SELECT clm_id,
           unnest(regexp_extract_all(remarks, '<[0-9]{9}>|<[0-9]{2}>-<[0-9]{7}>')) AS mention
    FROM bracketed
)
SELECT tin, count(*) AS mentions, count(DISTINCT clm_id) AS claims, cnt_bene_id > 10 AS listed
FROM written
JOIN summary ON tin = regexp_replace(mention, '[<>-]', '', 'g')
WHERE tin <> '000000000'
GROUP BY tin, cnt_bene_id
