SELECT table_name, column_name, shape,
       count(*) AS row_count,
       count(DISTINCT tin) AS distinct_values,
       count(*) / sum(count(*)) OVER (PARTITION BY table_name, column_name) AS row_share
FROM (
    SELECT *,
           CASE WHEN tin IS NULL THEN 'missing'
                WHEN replace(tin, ' ', '') = '' THEN 'blank'
                WHEN tin = '000000000' THEN 'sentinel'
                WHEN regexp_full_match(tin, '[0-9]{9}') THEN 'valid'
                WHEN regexp_full_match(tin, '[0-9]{2}-[0-9]{7}') THEN 'hyphenated'
                WHEN regexp_full_match(tin, '[0-9]{1,8}') THEN 'short'
                ELSE 'other' END AS shape
    FROM claim_values
)
GROUP BY table_name, column_name, shape
