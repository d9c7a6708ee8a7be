"""DuckDB equivalents of the corpus queries expressible in SQL, over views named after the tables."""

EXACT_DUPLICATES = r"""
    SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(plain) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
          FROM documents)
    WINDOW copies AS (PARTITION BY plain)"""

_WORDS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION = f"""
    WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
    items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words,
                     least(len(words), 10) AS size
              FROM benchmark WHERE size > 0),
    wanted AS (SELECT item_id, size, unnest(list_transform(range(1, len(words) - size + 2),
                          lambda at_word: array_to_string(words[at_word : at_word + size - 1], ' ')
                      )) AS phrase
               FROM items),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
               FROM docs),
    ahead AS (SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place
                         ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
              FROM places),
    phrases AS (SELECT doc_id, place, size, array_to_string(words[1 : size], ' ') AS phrase
                FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM items)) AS size
                      FROM ahead)),
    hits AS (SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
                    string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
             FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS word
                   FROM phrases JOIN wanted USING (phrase, size))
             GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
           item_ids IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (doc_id)"""


def _assignment_step_sql(iteration: int) -> str:
    """Build a CTE that finds each subvector's nearest centroid by brute force for one iteration."""
    return f"""
    assigned{iteration} AS MATERIALIZED (
        SELECT vec_id, label, part, entry, sum((x - y) * (x - y)) AS distance
        FROM components JOIN books{iteration} USING (part, place)
        GROUP BY vec_id, label, part, entry
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1)"""


def _update_step_sql(iteration: int) -> str:
    return f"""{_assignment_step_sql(iteration)},
    books{iteration + 1} AS MATERIALIZED (
        SELECT part, entry, place, coalesce(mean, y) AS y
        FROM books{iteration} LEFT JOIN (
            SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM assigned{iteration} JOIN components USING (vec_id, part) GROUP BY ALL)
        USING (part, entry, place))"""


VECTOR_CODES = f"""
    WITH components AS MATERIALIZED (
        SELECT *, place // width AS part
        FROM (SELECT vec_id, label, len(embedding) // 16 AS width,
                     unnest(range(len(embedding))) AS place,
                     floor(256 * unnest(embedding)::DOUBLE)::BIGINT AS x
              FROM embeddings
              WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding))),
    books0 AS MATERIALIZED (
        SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS y
        FROM components QUALIFY entry < 64),
    {_update_step_sql(0)}, {_update_step_sql(1)}, {_assignment_step_sql(2)}
    SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code,
           sum(distance)::BIGINT AS error,
           (sum(sum(distance)) OVER (PARTITION BY label))::BIGINT AS label_error,
           (SELECT sha256(string_agg(y, ',' ORDER BY part, entry, place)) FROM books2)
               AS codebooks_sha256
    FROM assigned2 GROUP BY vec_id, label"""
