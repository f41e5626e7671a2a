WITH text_columns (table_name, column_name, text_values) AS (
    SELECT 'members', 'segment', list(segment) FROM members
    UNION ALL SELECT 'members', 'state_cd', list(state_cd) FROM members
    UNION ALL SELECT 'members', 'county_cd', list(county_cd) FROM members
    UNION ALL SELECT 'providers', 'prvdr_name', list(prvdr_name) FROM providers
    UNION ALL SELECT 'providers', 'specialty', list(specialty) FROM providers
    UNION ALL SELECT 'providers', 'state_cd', list(state_cd) FROM providers
    UNION ALL SELECT 'enrollments', 'ein', list(ein) FROM enrollments
    UNION ALL SELECT 'claim_adjustments', 'action_cd', list(action_cd) FROM claim_adjustments
    UNION ALL SELECT 'claim_adjustments', 'new_tax_num', list(new_tax_num) FROM claim_adjustments
),
cells AS (
    SELECT table_name, column_name, unnest(coalesce(text_values, [NULL])) AS cell FROM text_columns
)
SELECT table_name, column_name,
       count(DISTINCT cell) AS distinct_values,
       count(DISTINCT tin) AS known_values,
       2 * known_values > distinct_values AS holds_identifiers
FROM cells
LEFT JOIN (SELECT DISTINCT tin FROM organisation_records) ON cell = tin
GROUP BY table_name, column_name
