-- Each run of digits is put between two private-use characters, so that a pattern can ask for
-- whole runs.
WITH marked AS (
    SELECT clm_id,
           regexp_replace(remarks, '([0-9]+)', chr(57344) || '\1' || chr(57344), 'g') AS remarks,
           '\x{E000}[0-9]{2}(\x{E000}-\x{E000})?[0-9]{7}\x{E000}' AS mention
    FROM facility_claims
    WHERE remarks IS NOT NULL
)
SELECT clm_id,
       replace(regexp_replace(remarks, mention, '[TIN]', 'g'), chr(57344), '') AS redacted_text,
       len(regexp_extract_all(remarks, mention))::INTEGER AS redactions
FROM marked
