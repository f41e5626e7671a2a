SELECT unnest(['computed', 'saved']) AS measured_on, *
FROM (
    SELECT count(*) AS total_records,
           count(vtin) AS non_null_vtins,
           total_records - non_null_vtins AS null_vtins,
           round_even(1000 * non_null_vtins / nullif(total_records, 0), 0) / 10 AS success_pct
    FROM token_list
)
