WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
),
scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_dot_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors AS query
    JOIN vectors AS candidate ON candidate.vec_id <> query.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 20
