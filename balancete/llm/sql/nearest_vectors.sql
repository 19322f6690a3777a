WITH parts AS (
    SELECT vec_id, unnest(embedding)::DOUBLE AS x, unnest(range(len(embedding))) AS dimension FROM embeddings
), components AS (
    SELECT vec_id, dimension, TRY_CAST(floor(1024 * x) AS BIGINT) AS component
    FROM parts
    QUALIFY bool_and(coalesce(isfinite(x), false)) OVER (PARTITION BY vec_id)
), scores AS (
    SELECT asked.vec_id AS query_id, candidate.vec_id, sum(asked.component * candidate.component)::BIGINT AS score
    FROM components AS asked JOIN components AS candidate USING (dimension)
    WHERE asked.vec_id % 100 = 0 AND candidate.vec_id <> asked.vec_id
    GROUP BY ALL
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 10
