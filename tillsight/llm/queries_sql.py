"""DuckDB SQL for the corpus query columns that do not depend on a fitted model."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_NON_SPACE = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_WORDS = f"regexp_extract_all({_LOWERCASE_TEXT}, {_ALPHANUMERIC}) AS words"

# CRC-32 of the id as a string: XOR in each digit, then run eight polynomial division steps.
_CRC32 = """
xor(4294967295, list_reduce(
    flatten([[ascii(digit)::BIGINT, -1, -1, -1, -1, -1, -1, -1, -1]
             FOR digit IN string_split(doc_id::VARCHAR, '')]),
    lambda crc, step: if(step >= 0, xor(crc, step), xor(crc >> 1, (crc & 1) * 3988292384)),
    4294967295))
"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(words, ' ')) AS token
    FROM (SELECT doc_id, {_CRC32} % 7 = 2 AS held_out,
                 regexp_extract_all({_LOWERCASE_TEXT}, {_NON_SPACE}) AS words
          FROM documents)
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
sizes AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), sizes
GROUP BY ALL
"""

TEXT_COUNTS = f"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, {_NON_SPACE}) AS words,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, {_NON_SPACE})] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER ahead AS phrase FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeats AS (
    SELECT doc_id, place FROM windows WHERE len(phrase) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS n
    FROM repeats, range(8) AS steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_WORDS} FROM documents),
items AS (SELECT item_id, {_WORDS} FROM benchmark),
windows AS (
    SELECT item_id,
           unnest([words[i : i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT doc_id, place, list(word) OVER ahead AS following FROM places
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
),
occurrences AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
    FROM (SELECT doc_id, place, size, following[1 : size] AS phrase
          FROM ahead, (SELECT DISTINCT len(phrase) AS size FROM windows)
          WHERE len(following) >= size)
    JOIN windows USING (phrase)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS hit_words, count(DISTINCT item_id) AS hit_items,
           string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM occurrences GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
       coalesce(hit_items, 0) AS n_items, sha256(coalesce(listed, '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

LICENSE_MENTIONS = f"""
WITH texts AS (SELECT doc_id, {_WORDS} FROM documents),
places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM texts
),
mentions AS (
    SELECT doc_id, place,
           CASE WHEN word IN ('mit', 'apache') AND lead(word) OVER onward = 'license' THEN word
                WHEN word = 'general' AND lead(word) OVER onward = 'public'
                     AND lead(word, 2) OVER onward = 'license' THEN 'gpl' END AS label
    FROM places WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
       max(place) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id)
GROUP BY ALL
"""
