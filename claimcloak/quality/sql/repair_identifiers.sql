SELECT lpad(digits, 9, '0') AS tin,
       count(DISTINCT bene_id) AS cnt_bene_id,
       count(DISTINCT clm_id) AS cnt_clm_id,
       count(DISTINCT spelling) AS spellings
FROM (
    SELECT tin AS spelling, bene_id, clm_id,
           regexp_replace(
               translate(tin, '０１２３４５６７８９', '0123456789'), '[- \t\r\n]', '', 'g'
           ) AS digits
    FROM records
)
WHERE regexp_full_match(digits, '[0-9]{1,9}') AND NOT regexp_full_match(digits, '0+')
GROUP BY ALL
HAVING cnt_bene_id > 10
