"""Reference DuckDB queries for the jobs that can be expressed in SQL, used by tests to verify results.

The queries favour obvious correctness over performance.
"""

# Assumes turn numbers are unique within each conversation.
CHAT_TRANSCRIPTS_SQL = """
WITH blocks AS (
    SELECT DISTINCT conv_id, turn, role, coalesce(text, '') || '<|im_end|>' || chr(10) AS speech,
           '<|im_start|>' || coalesce(role, 'unknown') || chr(10) || speech AS block
    FROM conversations
    WHERE conv_id IS NOT NULL
), logs AS (
    SELECT conv_id, list(block ORDER BY turn) AS blocks,
           string_agg((stop - length(speech)) || ':' || stop, ',' ORDER BY turn) FILTER (role = 'assistant') AS spans
    FROM (SELECT *, sum(length(block)) OVER (PARTITION BY conv_id ORDER BY turn) AS stop FROM blocks)
    GROUP BY conv_id
)
SELECT min(conv_id) AS conv_id, 0::BIGINT AS part, len(blocks) AS n_turns, count(*) AS n_copies,
       array_to_string(blocks, '') AS text, coalesce(spans, '') AS loss_spans
FROM logs
WHERE NOT EXISTS (
    SELECT 1 FROM logs longer
    WHERE len(longer.blocks) > len(logs.blocks) AND longer.blocks[1:len(logs.blocks)] = logs.blocks
)
GROUP BY blocks, spans
"""

# A verbatim match is a run of consecutive equal words at a constant offset.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS (
    SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), equal AS (
    SELECT d.id, i.id AS item_id, least(i.n_words, 10) AS needed, d.place, d.place - i.place AS shift,
           d.place - row_number() OVER (PARTITION BY d.id, i.id, d.place - i.place ORDER BY d.place) AS run
    FROM places d
    JOIN places i USING (word)
    WHERE NOT d.is_item AND i.is_item
), runs AS (
    SELECT id, item_id::VARCHAR AS item, min(place) AS first, count(*) AS n, count(*) >= needed AS quotes
    FROM equal
    GROUP BY id, item_id, needed, shift, run
), found AS (
    SELECT id, max(n) AS longest, arg_min(first, (-n, first)) AS longest_start,
           len(list_distinct(flatten(list(range(first, first + n)) FILTER (quotes)))) AS hit,
           count(DISTINCT item) FILTER (quotes) AS items,
           string_agg(DISTINCT item, ',' ORDER BY item) FILTER (quotes) AS listed
    FROM runs
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated,
       coalesce(longest, 0) AS longest_match, longest_start
FROM texts
LEFT JOIN found USING (id)
WHERE NOT is_item
"""

QUALITY_VERDICTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER onwards || ' ' || lead(word, 2) OVER onwards AS three
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered
    FROM (SELECT * FROM windows WHERE three IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words, n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
       NOT base_failed AND 2 * n_dup_lines <= len(lines) AND 10 * n_symbols <= n_words
           AND 4 * len(regexp_extract_all(body, '!')) <= n_words
           AND 2 * len(regexp_extract_all(body, '\p{Lu}')) <= word_chars
           AND 10 * len(regexp_extract_all(body, '[\pL\pM]')) >= 6 * word_chars
           AND word_chars BETWEEN 2 * n_words AND 15 * n_words AS kept
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT covered) AS repeated FROM repeats GROUP BY doc_id) USING (doc_id)
"""
