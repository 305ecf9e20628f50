WITH texts AS (
    SELECT row_number() OVER () AS n, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated AS (
    SELECT n, first_word
    FROM (SELECT n, unnest(range(1, len(words) - 1)) AS first_word,
                 unnest(list_transform(range(1, len(words) - 1), lambda i: words[i:i + 2])) AS phrase
          FROM texts)
    QUALIFY count(*) OVER (PARTITION BY n, phrase) > 1
), covered AS (
    SELECT n, count(DISTINCT first_word + step) AS word_count
    FROM repeated, range(3) steps(step)
    GROUP BY n
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(word_count, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (n)
