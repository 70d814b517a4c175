"""Brute-force DuckDB reference queries, run on unhashed words, for the corpus jobs that can be expressed in SQL."""

_LOWER = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NOT_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATES_SQL = f"""
WITH RECURSIVE split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_NOT_SPACE}) AS words FROM documents),
sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM split
),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a
),
classes AS (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN classes USING (doc_id)
"""

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_NOT_SPACE}) AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 18)) AS start,
           unnest([array_to_string(words[i:i + 19], ' ') FOR i IN range(1, len(words) - 18)]) AS passage
    FROM split
),
later AS (SELECT doc_id, start FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM split)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_OVERLAP_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words FROM documents),
items AS (
    SELECT item_id::VARCHAR AS item_id, regexp_extract_all({_LOWER}, {_ALPHANUMERIC}) AS words,
           least(len(words), 10) AS size
    FROM benchmark
),
item_windows AS (
    SELECT item_id,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
),
sized AS (SELECT doc_id, words, unnest((SELECT list(DISTINCT size) FROM items WHERE size > 0)) AS size FROM split),
document_windows AS (
    SELECT doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM sized
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(start, start + size)) AS place
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
"""

UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all({_LOWER}, {_NOT_SPACE}), ' ')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1::DOUBLE) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""
