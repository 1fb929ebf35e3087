-- The counts and the base verdict of document_quality, without its adaptive thresholds.
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
           unnest([words[i : i + 7] FOR i IN range(1, len(words) - 6)]) AS eight_words
    FROM texts
), repeated_words AS (
    SELECT doc_id, unnest(range(place, place + 8)) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, eight_words) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts
LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS repeats FROM repeated_words GROUP BY ALL)
    USING (doc_id)
