WITH moduli (modulus) AS (
    VALUES (1000), (1000000), (1000000000), (1000000000000), (1::BIGINT << 60)
),
token_groups AS (
    SELECT modulus, count(*) AS size
    FROM listed_tokens, moduli
    WHERE secret = 'fixture-key'
    GROUP BY modulus, token_number % modulus
)
SELECT modulus,
       coalesce(sum(size), 0)::BIGINT AS tins,
       count(size) AS distinct_tokens,
       coalesce(sum(size) FILTER (size > 1), 0)::BIGINT AS colliding_tins,
       coalesce(max(size), 0) AS largest_group
FROM moduli
LEFT JOIN token_groups USING (modulus)
GROUP BY modulus
