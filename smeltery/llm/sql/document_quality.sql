WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(
            string_split(coalesce(text, ''), chr(10)),
            lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS place FROM repeated) GROUP BY doc_id
), stops AS (
    SELECT doc_id, count(*) AS n_stop_words FROM words
    WHERE lower(word) IN (SELECT unnest(string_split(
        'the of and to a in is that it for on was with as be by this are at from have not '
        || 'der die und den von zu das mit sich des auf für ist im nicht dem ein eine als '
        || 'de la le et les en un du une que est pour dans qui sur au par pas avec '
        || 'el y los se del las por con no una para su al es lo', ' ')))
    GROUP BY doc_id
), counts AS (
    SELECT doc_id, len(words) AS n_words,
        length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeat_words, 0) AS n_repeat_words,
        coalesce(n_stop_words, 0) AS n_stop_words,
        len(lines) AS n_lines,
        len(list_filter(
            lines, lambda line: regexp_matches(line, '^[\x20\x09-\x0D]*[-*•‣◦][\x20\x09-\x0D]')
        )) AS n_bullet_lines,
        len(list_filter(
            lines, lambda line: regexp_matches(line, '(\.\.\.|…)[\x20\x09-\x0D]*$')
        )) AS n_ellipsis_lines
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN stops USING (doc_id)
), judged AS (
    SELECT *, concat_ws(',',
        if(n_words < 50, 'n_words', NULL),
        if(word_chars / greatest(n_words, 1) NOT BETWEEN 3 AND 10, 'mean_word_length', NULL),
        if(10 * n_symbols > n_words, 'symbol_ratio', NULL),
        if(50 * n_stop_words < greatest(n_words, 1), 'stop_word_ratio', NULL),
        if(2 * n_repeat_words > n_words, 'repeat_word_ratio', NULL),
        if(2 * n_dup_lines > n_lines, 'dup_line_ratio', NULL),
        if(10 * n_bullet_lines > 9 * n_lines, 'bullet_line_ratio', NULL),
        if(10 * n_ellipsis_lines > 3 * n_lines, 'ellipsis_line_ratio', NULL)
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
