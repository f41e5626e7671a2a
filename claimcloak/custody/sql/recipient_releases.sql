WITH lists AS (
    SELECT state_cd, tin,
           count(DISTINCT bene_id) AS cnt_bene_id,
           count(DISTINCT clm_id) AS cnt_clm_id
    FROM organisation_records
    JOIN members USING (bene_id)
    WHERE state_cd IS NOT NULL
    GROUP BY state_cd, tin
    HAVING cnt_bene_id > 10
),
hashed AS (
    SELECT *,
           encode('fixture-key/' || state_cd) AS secret,
           unhex(rpad(if(octet_length(secret) > 64, sha256(secret), hex(secret)), 128, '0'))::BIT
               AS block,
           xor(block, unhex(repeat('36', 64))::BIT)::BLOB AS inner_block,
           xor(block, unhex(repeat('5c', 64))::BIT)::BLOB AS outer_block,
           sha256(outer_block || unhex(sha256(inner_block || encode(tin)))) AS digest
    FROM lists
)
SELECT state_cd, printf('V%019d', ('0x' || left(digest, 15))::BIGINT) AS vtin,
       cnt_bene_id, cnt_clm_id
FROM hashed
