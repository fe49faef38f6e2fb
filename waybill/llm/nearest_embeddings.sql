-- For each id divisible by 50, the five other embeddings with the highest integer inner product, by brute force.
WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), usable AS (
    SELECT vec_id FROM components GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false))
), quantized AS (
    SELECT vec_id, place, TRY_CAST(floor(256 * x) AS BIGINT) AS x FROM components JOIN usable USING (vec_id)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id, sum(query.x * candidate.x)::BIGINT AS score
    FROM quantized AS query JOIN quantized AS candidate USING (place)
    WHERE query.vec_id % 50 = 0 AND query.vec_id <> candidate.vec_id
    GROUP BY query.vec_id, candidate.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
