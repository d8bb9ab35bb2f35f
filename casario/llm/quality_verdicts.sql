-- `queries.quality_verdicts` in DuckDB SQL, on texts instead of hashes. Ids are taken to be unique.
WITH texts AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), all_lines AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           unnest(range(len(string_split(text, chr(10))))) AS line_number
    FROM texts
), lines AS (
    SELECT *, regexp_extract_all(regexp_replace(lower(line), '[0-9]+', '0', 'g'),
                                 '[^\x20\x09-\x0D]+') AS normalised
    FROM all_lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), hosts AS (
    SELECT source, count(DISTINCT doc_id) AS of_host FROM lines GROUP BY source
), frequencies AS (
    SELECT source, normalised, count(DISTINCT doc_id) AS n FROM lines GROUP BY source, normalised
), marked AS (
    SELECT l.*, n > 50 OR (n > 4 AND 100 * n > 1 * of_host) AS is_removed
    FROM lines l
    JOIN frequencies f ON f.source IS NOT DISTINCT FROM l.source AND f.normalised = l.normalised
    JOIN hosts h ON h.source IS NOT DISTINCT FROM l.source
), by_lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n_dup_lines,
           list_sort(list(line_number::INTEGER) FILTER (is_removed)) AS removed_lines,
           sum(len(normalised)) FILTER (is_removed) AS n_removed_words
    FROM marked
    GROUP BY doc_id
), places AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS run
    FROM places
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE run IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
), by_windows AS (
    SELECT doc_id, count(DISTINCT covered) AS n_repeat_words
    FROM (SELECT doc_id, unnest(range(place, place + 3)) AS covered FROM repeated)
    GROUP BY doc_id
), measured AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(n_dup_lines, 0) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words,
           coalesce(removed_lines, []) AS removed_lines,
           coalesce(n_removed_words, 0)::BIGINT AS n_removed_words
    FROM texts LEFT JOIN by_lines USING (doc_id) LEFT JOIN by_windows USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT base_failed AND 100 * n_removed_words <= 50 * n_words AS kept,
       removed_lines, n_removed_words
FROM measured
