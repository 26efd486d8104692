WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id,
           candidate.vec_id,
           list_dot_product(asked.vector, candidate.vector)::BIGINT AS score
    FROM vectors asked
    JOIN vectors candidate ON candidate.vec_id <> asked.vec_id
    WHERE asked.vec_id % 100 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id,
       score
FROM scores
QUALIFY rank <= 10
