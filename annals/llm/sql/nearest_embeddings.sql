-- The ten nearest neighbours of each embedding whose id is divisible by 100, by comparing it with all others.
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), scored AS (
    SELECT asking.vec_id AS query_id, offered.vec_id, list_distance(asking.vector, offered.vector) AS score
    FROM usable AS asking JOIN usable AS offered ON len(asking.vector) = len(offered.vector)
    WHERE asking.vec_id % 100 = 0 AND asking.vec_id <> offered.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 10
