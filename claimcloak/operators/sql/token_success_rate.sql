SELECT round_even(1000 * count(vtin) / nullif(count(*), 0), 0) / 10 AS success_pct FROM token_list
