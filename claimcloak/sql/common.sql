WITH
-- Every value of every identifier column of the current claims.
claim_values AS (
    SELECT 'carrier_lines' AS table_name, 'tax_num' AS column_name, tax_num AS tin,
           bene_id, clm_id, npi, clm_thru_dt, load_ts
    FROM carrier_lines
    UNION ALL
    SELECT 'facility_claims', 'owng_prvdr_tin_num', owng_prvdr_tin_num,
           bene_id, clm_id, npi, clm_thru_dt, load_ts
    FROM facility_claims
    UNION ALL
    SELECT 'clinic_claims', 'tax_num', tax_num, bene_id, clm_id, npi, clm_thru_dt, load_ts
    FROM clinic_claims
    UNION ALL
    SELECT 'clinic_claims', 'owng_prvdr_tin_num', owng_prvdr_tin_num,
           bene_id, clm_id, npi, clm_thru_dt, load_ts
    FROM clinic_claims
),
records AS (
    SELECT * FROM claim_values WHERE tin IS NOT NULL
),
organisation_records AS (
    SELECT * FROM records WHERE regexp_full_match(tin, '[0-9]{9}') AND tin <> '000000000'
),
summary AS (
    SELECT tin, count(DISTINCT bene_id) AS cnt_bene_id, count(DISTINCT clm_id) AS cnt_clm_id
    FROM records
    GROUP BY tin
),
listed AS (
    SELECT * FROM summary WHERE cnt_bene_id > 10 AND tin <> '000000000'
),
id_list AS (
    SELECT tin, repeat(' ', 20) AS vtin, cnt_bene_id, cnt_clm_id FROM listed
),
-- The public trial keys with their two HMAC blocks.
padded_keys AS (
    SELECT secret,
           unhex(rpad(hex(encode(secret)), 128, '0'))::BIT AS block,
           xor(block, unhex(repeat('36', 64))::BIT)::BLOB AS inner_block,
           xor(block, unhex(repeat('5c', 64))::BIT)::BLOB AS outer_block
    FROM (VALUES ('fixture-key'), ('other-key')) AS trial_keys (secret)
),
listed_tokens AS (
    SELECT secret, tin,
           sha256(outer_block || unhex(sha256(inner_block || encode(tin)))) AS digest,
           ('0x' || left(digest, 15))::BIGINT AS token_number,
           printf('V%019d', token_number) AS vtin
    FROM listed, padded_keys
    WHERE regexp_full_match(tin, '[0-9]{9}')
),
token_list AS (
    SELECT tin, vtin, cnt_bene_id, cnt_clm_id
    FROM listed
    LEFT JOIN (SELECT tin, vtin FROM listed_tokens WHERE secret = 'fixture-key') USING (tin)
)
