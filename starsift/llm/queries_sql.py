"""Brute-force DuckDB reference SQL over a ``documents`` view, for queries with exact results."""

WORD_LISTS_SQL = r"""
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents"""

TEXT_DUPLICATE_CLUSTERS_SQL = f"""
    WITH RECURSIVE sets AS (
        SELECT doc_id, list_distinct([
            array_to_string(words[place + 1 : place + 5], ' ')
            FOR place IN range(greatest(len(words) - 4, sign(len(words))))]) AS shingles
        FROM ({WORD_LISTS_SQL})),
    members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other
        FROM members a JOIN members b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reachable AS (
        SELECT doc_id, doc_id AS other FROM sets
        UNION
        SELECT reachable.doc_id, links.other
        FROM reachable JOIN links ON links.doc_id = reachable.other)
    SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
    FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reachable GROUP BY ALL)
        USING (doc_id)"""

# DuckDB has no CRC-32 function, so held-out document ids are read from the ``held_out_ids`` table.
UNIGRAM_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
            unnest(list_append(words, '')) AS token
        FROM ({WORD_LISTS_SQL})),
    counts AS (SELECT token, count(*) AS uses FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT sum(uses)::BIGINT AS train_tokens, count(*) AS kinds FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(uses) AS n_known, train_tokens,
        sum(log10((coalesce(uses, 0) + 1e-1) / (train_tokens + 1e-1 * (kinds + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY ALL"""
