WITH codes AS (
    SELECT vec_id, array_to_string(list_transform(embedding, lambda x: if(x > 0, '1', '0')), '')::BIT AS code
    FROM embeddings
    WHERE len(embedding) > 0
)
SELECT
    query.vec_id AS query_id,
    row_number() OVER (
        PARTITION BY query.vec_id ORDER BY bit_count(xor(query.code, item.code)), item.vec_id
    )::INTEGER AS rank,
    item.vec_id AS neighbor_id,
    bit_count(xor(query.code, item.code))::INTEGER AS distance
FROM codes AS query, codes AS item
WHERE query.vec_id % 100 = 0
QUALIFY rank <= 10
