WITH components AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE * 1024 AS x
    FROM embeddings),
usable AS (
    SELECT vec_id FROM embeddings WHERE embedding IS NOT NULL
    EXCEPT
    SELECT vec_id FROM components GROUP BY vec_id
    HAVING bool_or(x IS NULL OR NOT isfinite(x)) OR sum(x * x) >= 4e18),
whole AS (
    SELECT vec_id, place, TRY_CAST(floor(x) AS BIGINT) AS x FROM components JOIN usable USING (vec_id)),
products AS (
    SELECT q.vec_id AS query_id, r.vec_id, sum(q.x * r.x)::BIGINT AS score
    FROM whole q JOIN whole r USING (place) WHERE q.vec_id % 100 = 0 GROUP BY ALL),
scores AS (
    SELECT q.vec_id AS query_id, r.vec_id, coalesce(p.score, 0) AS score
    FROM usable q JOIN usable r ON q.vec_id <> r.vec_id
    LEFT JOIN products p ON p.query_id = q.vec_id AND p.vec_id = r.vec_id
    WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 10
