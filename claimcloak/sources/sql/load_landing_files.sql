WITH headers AS (
    SELECT file_name,
           string_split(
               translate(raw_line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '|'
           ) AS names
    FROM landing_lines
    WHERE line_no = 1
),
judged AS (
    SELECT file_name, line_no,
           string_split(raw_line, '|') AS fields,
           nullif(fields[list_position(names, 'tax_num')], '') AS biller,
           nullif(fields[list_position(names, 'owng_prvdr_tin_num')], '') AS owner,
           nullif(fields[list_position(names, 'bene_id')], '') AS person,
           nullif(fields[list_position(names, 'clm_id')], '') AS claim,
           CASE WHEN names IS NULL
                  OR len(names) <> len(list_distinct(names))
                  OR NOT list_has_all(names, ['bene_id', 'clm_id'])
                  OR NOT list_has_any(names, ['tax_num', 'owng_prvdr_tin_num']) THEN 'header'
                WHEN len(fields) <> len(names) THEN 'field_count'
                WHEN NOT regexp_full_match(person, '[0-9]{1,18}')
                  OR NOT regexp_full_match(claim, '[0-9]{1,18}') THEN 'bad_id'
           END AS reject_reason
    FROM landing_lines
    LEFT JOIN headers USING (file_name)
    WHERE line_no <> 1
)
SELECT file_name, line_no,
       if(reject_reason IS NULL, biller, NULL) AS tax_num,
       if(reject_reason IS NULL, owner, NULL) AS owng_prvdr_tin_num,
       if(reject_reason IS NULL, person, NULL)::BIGINT AS bene_id,
       if(reject_reason IS NULL, claim, NULL)::BIGINT AS clm_id,
       reject_reason
FROM judged
