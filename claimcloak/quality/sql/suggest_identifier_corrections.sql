WITH garbled AS (
    SELECT tin, npi, count(*) AS record_count, sum(count(*)) OVER (PARTITION BY tin) AS all_records
    FROM records
    WHERE length(tin) = 9 AND length(regexp_replace(tin, '[0-9]', '', 'g')) = 1
    GROUP BY tin, npi
),
staff AS (
    SELECT DISTINCT tin AS suggested_tin, npi FROM organisation_records
)
SELECT tin, suggested_tin,
       all_records::BIGINT AS records,
       sum(record_count)::BIGINT AS supporting_records
FROM garbled
JOIN staff USING (npi)
WHERE suggested_tin LIKE regexp_replace(tin, '[^0-9]', '_')
GROUP BY tin, suggested_tin, all_records
QUALIFY row_number() OVER (PARTITION BY tin ORDER BY supporting_records DESC, suggested_tin) = 1
