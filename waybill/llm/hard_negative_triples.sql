-- For each id divisible by 100, its five best positives with ten hard negatives each, by brute force.
WITH components AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings
    WHERE label IS NOT NULL
), usable AS (
    SELECT vec_id FROM components GROUP BY vec_id HAVING bool_and(coalesce(isfinite(x), false))
), quantized AS (
    SELECT vec_id, label, place, TRY_CAST(floor(256 * x) AS BIGINT) AS x FROM components JOIN usable USING (vec_id)
), scores AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
        sum(anchor.x * other.x)::BIGINT AS score
    FROM quantized AS anchor JOIN quantized AS other USING (place)
    WHERE anchor.vec_id % 100 = 0 AND anchor.vec_id <> other.vec_id
    GROUP BY ALL
), positives AS (
    SELECT * FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
    row_number() OVER (
        PARTITION BY anchor_id, positive.vec_id ORDER BY negative.score DESC, negative.vec_id
    )::INTEGER AS rank,
    negative.vec_id AS negative_id, positive.score AS positive_score, negative.score AS negative_score
FROM positives AS positive JOIN scores AS negative USING (anchor_id)
WHERE NOT negative.alike AND 100 * negative.score BETWEEN 30 * positive.score AND 90 * positive.score
QUALIFY rank <= 10
