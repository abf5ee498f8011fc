"""DuckDB SQL reference implementations of selected queries, used to verify results in tests."""

_WORDS_CTE = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents)"""

REMOVE_REPEATED_PASSAGES_SQL = f"""{_WORDS_CTE},
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS wording, count(*) OVER ahead AS width
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position
                     ROWS BETWEEN 0 PRECEDING AND 34 FOLLOWING)),
counted AS (
    SELECT *, width = 35 AND count(*) OVER (PARTITION BY wording) > 1 AS is_repeated FROM windows),
covered AS (
    SELECT doc_id, word, position,
           bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING)
               AS goes
    FROM counted)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT goes), ''))
           AS kept_sha256
FROM (SELECT doc_id FROM texts) LEFT JOIN covered USING (doc_id) GROUP BY doc_id
"""

QUALITY_VERDICTS_SQL = rf"""{_WORDS_CTE},
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS wording, count(*) OVER ahead AS width
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position
                     ROWS BETWEEN 0 PRECEDING AND 4 FOLLOWING)),
repeated AS (
    SELECT * FROM windows WHERE width = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, wording) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_covered
    FROM (SELECT doc_id, unnest(range(position, position + 5)) AS place FROM repeated)
    GROUP BY doc_id),
lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10))
               IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts LEFT JOIN covered USING (doc_id))
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT base_failed AND word_chars BETWEEN 2 * n_words AND 20 * n_words
           AND 4 * n_symbols <= n_words
           AND 2 * len([word FOR word IN words IF regexp_matches(word, '\pL')]) >= n_words
           AND 2 * len(regexp_extract_all(body, '\p{{Lu}}{{2,}}')) <= n_words
           AND 4 * len(regexp_extract_all(body, '[!?]{{2,}}')) <= n_words
           AND 10 * len(regexp_extract_all(body, '[\x00-\x08\x0E-\x1F\x{{FFFD}}]')) <= n_words
           AS kept
FROM lined
"""
