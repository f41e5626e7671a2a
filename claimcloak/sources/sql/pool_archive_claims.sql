SELECT tin,
       count(DISTINCT bene_id) AS cnt_bene_id,
       count(DISTINCT clm_id) AS cnt_clm_id,
       bool_or(archived) AS in_archive
FROM (
    SELECT tin, bene_id, clm_id, false AS archived FROM records
    UNION ALL
    SELECT printf('%09d', tax_num::BIGINT), bene_id, clm_id, true
    FROM archive_claims
    WHERE tax_num BETWEEN 0 AND 999999999
)
WHERE tin <> '000000000'
GROUP BY tin
HAVING cnt_bene_id > 10
