WITH early AS (
    SELECT tin, count(DISTINCT bene_id) > 10 AND tin <> '000000000' AS is_listed
    FROM records
    WHERE load_ts < '2026-01-01'
    GROUP BY tin
),
sizes (phase, table_name, table_rows, table_format) AS (
    VALUES ('first', 'x_tin_list', (SELECT count(*) FROM early), 'parquet'),
           ('first', 'puf_tin_list', (SELECT count(*) FROM early WHERE is_listed), 'parquet'),
           ('first', 'puf_vtin_list', (SELECT count(*) FROM early WHERE is_listed), 'parquet'),
           ('replaced', 'x_tin_list', (SELECT count(*) FROM summary), 'orc'),
           ('replaced', 'puf_tin_list', (SELECT count(*) FROM listed), 'orc'),
           ('replaced', 'puf_vtin_list', (SELECT count(*) FROM listed), 'orc'),
           ('purged', 'x_tin_list', 0, NULL),
           ('purged', 'puf_tin_list', 0, NULL),
           ('purged', 'puf_vtin_list', (SELECT count(*) FROM listed), 'orc')
)
SELECT phase, table_name, table_rows, table_rows AS stored_rows,
       CASE WHEN table_rows > 0 THEN true END AS managed,
       CASE WHEN table_rows > 0 THEN table_format END AS table_format
FROM sizes
