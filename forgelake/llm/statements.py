"""Reference DuckDB SQL for the exact corpus jobs in `queries`. Not designed to run at scale."""

from forgelake.llm.quality_rules import STOP_WORD_FORMS

_LOWER_TEXT_SQL = """translate(
    coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)"""
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words FROM documents
),
shingles AS (
    SELECT DISTINCT
        doc_id, unnest([words[i:i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS n
    FROM shingles a
    JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT src, dst
    FROM shared
    JOIN sizes a ON a.doc_id = src
    JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT
    doc_id,
    n AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE src = doc_id) AS n_links
FROM sizes
"""

BENCHMARK_CONTAMINATION_SQL = f"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM documents
),
items AS (
    SELECT item_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_ALPHANUMERIC_PATTERN}) AS words FROM benchmark
),
windows AS (
    SELECT
        item_id,
        unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS passage
    FROM items
    WHERE len(words) > 0
),
passages AS (
    SELECT
        doc_id,
        unnest(range(1, len(words) - width + 2)) AS place,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM worded, (SELECT DISTINCT len(passage) AS width FROM windows)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + len(passage))) AS word
    FROM passages
    JOIN windows USING (passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT word) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM worded)
LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

DEDUPLICATED_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
),
judged AS (
    SELECT
        *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped
    FROM (
        SELECT *, regexp_replace({_LOWER_TEXT_SQL}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS line_key
        FROM lines
    )
)
SELECT
    doc_id,
    count(*) AS n_lines,
    count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged
GROUP BY doc_id
"""

QUALITY_RULE_VERDICTS_SQL = rf"""
WITH parts AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        regexp_extract_all(whole, {_NON_WHITESPACE_PATTERN}) AS words,
        len([word FOR word IN words IF word IN {STOP_WORD_FORMS}]) AS n_stop_words,
        [l FOR l IN string_split(whole, chr(10)) IF regexp_matches(l, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM documents
),
repeated AS (
    SELECT doc_id, place
    FROM (
        SELECT
            doc_id,
            unnest(range(1, len(words) - 1)) AS place,
            unnest([words[i:i + 2] FOR i IN range(1, len(words) - 1)]) AS triple
        FROM parts
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 3)) FROM repeated),
judged AS (
    SELECT
        doc_id,
        len(words) AS n_words,
        length(regexp_replace(whole, '[ \t-\r]', '', 'g')) AS word_chars,
        len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
        coalesce(n_covered, 0) AS n_repeat_words,
        n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed,
        concat_ws(
            ',',
            if(n_words < 50, 'too_short', NULL),
            if(2 * n_repeat_words > n_words, 'repeated_phrases', NULL),
            if(word_chars NOT BETWEEN 3 * n_words AND 12 * n_words, 'word_length', NULL),
            if(5 * n_symbols > n_words, 'symbols', NULL),
            if(5 * len(regexp_extract_all(whole, '\p{{Lu}}')) > 2 * word_chars, 'capitals', NULL),
            if(25 * n_stop_words < n_words, 'stop_words', NULL),
            if(2 * n_dup_lines > len(lines), 'repeated_lines', NULL),
            if(
                10 * len([l FOR l IN lines IF l ~ '^[ \t-\r]*[-*•][ \t-\r].*']) > 9 * len(lines),
                'bullet_lines',
                NULL
            ),
            if(
                2 * len([l FOR l IN lines IF l ~ '.*(\.\.\.|…)[ \t-\r]*$']) > len(lines),
                'ellipsis_lines',
                NULL
            )
        ) AS failed_rules
    FROM parts
    LEFT JOIN (SELECT doc_id, count(*) AS n_covered FROM covered GROUP BY doc_id) USING (doc_id)
)
SELECT * EXCLUDE (failed_rules), failed_rules = '' AS kept, failed_rules FROM judged
"""
