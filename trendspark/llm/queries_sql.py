"""DuckDB SQL reference implementations of the corpus queries, written for correctness rather than performance.

Queries that need a fitted model, a tokenizer or XXH64 cannot be expressed in SQL and are omitted.
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT row_number() OVER () AS row_id, vec_id, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.row_id, q.vec_id AS query_id, c.vec_id,
        coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(q.vector, c.vector)]), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY row_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

SECRETS_PER_DOCUMENT = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, source, lang, coalesce(text, '') AS text FROM documents
), kinds(turn, kind, pattern, min_length) AS (VALUES
    (1, 'assign', '(?:[pP][aA][sS][sS][wW](?:[oO][rR])?[dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]'
        || '|[aA][pP][iI]_?[kK][eE][yY])["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 6),
    (2, 'access', '(AKIA[A-Z0-9]+)', 20),
    (3, 'hex', '([0-9a-f]{24,})', 24),
    (4, 'owned', '([\w-]{20,})', 20)
), matches AS (
    SELECT row_id, source, lang, turn, kind, min_length,
        unnest(range(len(regexp_extract_all(text, pattern)))) AS number,
        unnest(regexp_split_to_array(text, pattern)) AS gap,
        unnest(regexp_extract_all(text, pattern)) AS whole,
        unnest(regexp_extract_all(text, pattern, 1)) AS value
    FROM docs, kinds
), candidates AS (
    SELECT *, sum(length(gap) + length(whole)) OVER (PARTITION BY row_id, turn ORDER BY number) AS stop
    FROM matches
    QUALIFY length(value) >= min_length
        AND (kind <> 'owned' OR value GLOB '*[0-9]*' AND value GLOB '*[a-z]*' AND value GLOB '*[A-Z]*'
            AND NOT regexp_full_match(lower(value), '0x[0-9a-f]{1,16}[ul]+')
            AND length(value) <= 3 * len([place FOR place IN range(1, length(value))
                IF regexp_matches(value[place:place + 2], '^([a-z][A-Z0-9]|[A-Z][0-9]|[A-Z]{2}[a-z]|[0-9][A-Za-z])')]))
), verdicts AS (
    SELECT value, count(DISTINCT [source]) >= 3 AS is_example,
        list_unique(string_split(value, '')) >= 6 AND NOT regexp_matches(
            lower(value), 'example|sample|dummy|placeholder|change_?me|your[_-]|redacted|password|xxxxx|123456|abcdef'
        ) AS looks_random,
        count(DISTINCT [source]) = 1 AND looks_random AS is_live
    FROM candidates GROUP BY value
), judged AS (
    SELECT row_id, turn, kind, stop - length(whole) AS start, stop, is_example, looks_random, is_live
    FROM candidates JOIN verdicts USING (value)
), reported AS (
    SELECT *, concat_ws(':', kind, start, stop) AS span FROM judged j
    WHERE kind <> 'owned' OR looks_random AND NOT is_example AND NOT EXISTS (
        FROM judged b WHERE b.row_id = j.row_id AND b.kind <> 'owned' AND b.start <= j.start AND j.stop <= b.stop
    )
)
SELECT doc_id,
    count(*) FILTER (kind = 'assign') AS n_assign,
    count(*) FILTER (kind = 'access') AS n_access,
    count(*) FILTER (kind = 'hex') AS n_hex,
    sha256(coalesce(string_agg(span, ',' ORDER BY start, turn) FILTER (kind <> 'owned'), '')) AS base_sha256,
    coalesce(string_agg(span, ',' ORDER BY start, turn), '') AS spans,
    count(*) FILTER (is_live) AS n_live,
    count(*) FILTER (is_example) AS n_example
FROM docs LEFT JOIN reported USING (row_id)
GROUP BY row_id, doc_id
"""

REPEATED_PASSAGES = """
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, encode(coalesce(text, '')) AS bytes FROM documents
), windows AS (
    SELECT row_id, place, hex(bytes[place:place]) AS byte, place + 199 <= octet_length(bytes) AS is_whole,
        md5_number(bytes[place:place + 199]) AS digest
    FROM (SELECT row_id, bytes, unnest(generate_series(1, octet_length(bytes))) AS place FROM docs)
), repeated AS (
    SELECT digest FROM windows WHERE is_whole GROUP BY digest HAVING count(*) > 1
), covered AS (
    SELECT row_id, place, byte,
        count(repeated.digest) OVER (PARTITION BY row_id ORDER BY place ROWS 199 PRECEDING) > 0 AS is_removed
    FROM windows LEFT JOIN repeated USING (digest)
), runs AS (
    SELECT *, is_removed AND NOT lag(is_removed, 1, false) OVER (PARTITION BY row_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id, count(place) AS n_bytes,
    count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (opens_span) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), ''))) AS kept_sha256
FROM (SELECT row_id, doc_id FROM docs) LEFT JOIN runs USING (row_id)
GROUP BY row_id, doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest_id
    FROM pages
), records AS (
    SELECT *, if(strlen(payload) >= 1000 AND page_id IS DISTINCT FROM largest_id, largest_id, NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM records
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, array_to_string(words[place:place + size - 1], ' ') AS phrase
    FROM (SELECT *, unnest(generate_series(1, len(words) - size + 1)) AS place FROM items WHERE size > 0)
), ahead AS (
    SELECT row_id, place,
        list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), phrases AS (
    SELECT row_id, place, size, array_to_string(words[1:size], ' ') AS phrase
    FROM ahead, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT row_id, item_id, unnest(range(place, place + size)) AS hit FROM phrases JOIN windows USING (size, phrase)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT row_id, doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (row_id)
GROUP BY row_id, doc_id, n_words
"""

BEST_MATCHING_DOCUMENTS = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, {_WORDS} AS words FROM documents
), corpus AS (
    SELECT count(*) AS n_documents, sum(len(words))::BIGINT AS n_terms FROM docs WHERE len(words) > 0
), postings AS (
    SELECT row_id, doc_id, term, count(*) AS tf, 75 + 25 * n * n_documents // n_terms AS m
    FROM (SELECT row_id, doc_id, len(words) AS n, unnest(words) AS term FROM docs), corpus GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_documents
), asked AS (
    SELECT item_id, text, unnest({_WORDS}) AS term FROM (SELECT DISTINCT item_id, text FROM benchmark)
), scores AS (
    SELECT item_id, text, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) GROUP BY item_id, text, row_id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id, text ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
