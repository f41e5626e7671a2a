WITH pairs AS (
    SELECT npi, tin, count(DISTINCT bene_id) AS cnt_bene_id, count(DISTINCT clm_id) AS claims
    FROM organisation_records
    GROUP BY npi, tin
),
totals AS (
    SELECT npi, count(DISTINCT tin) AS tins, count(DISTINCT bene_id) AS people
    FROM organisation_records
    GROUP BY npi
)
SELECT npi, tin, cnt_bene_id, tins, cnt_bene_id / people AS people_share
FROM pairs
JOIN totals USING (npi)
WHERE cnt_bene_id > 10
QUALIFY row_number() OVER (PARTITION BY npi ORDER BY cnt_bene_id DESC, claims DESC, tin) = 1
