-- For every fiftieth vector, the five others with the highest inner product after quantising.
WITH quantised AS (
    SELECT
        vec_id,
        list_transform(embedding, lambda x: floor(256 * CAST(x AS DOUBLE))) AS components
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT
        asked.vec_id AS query_id,
        other.vec_id,
        CAST(list_dot_product(asked.components, other.components) AS BIGINT) AS score
    FROM quantised asked JOIN quantised other ON len(asked.components) = len(other.components)
    WHERE asked.vec_id % 50 = 0 AND asked.vec_id != other.vec_id
)
SELECT
    query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id,
    score
FROM scored
QUALIFY rank <= 5
