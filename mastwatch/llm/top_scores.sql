WITH quantised AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS codes FROM embeddings
    WHERE len([x FOR x IN embedding IF NOT coalesce(isfinite(x), false)]) = 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.codes, other.codes)]), 0)::BIGINT AS score
    FROM quantised query JOIN quantised other ON other.vec_id <> query.vec_id
    WHERE query.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
