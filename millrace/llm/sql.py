"""DuckDB reference queries for the operators that produce exact results.

The queries read a ``documents`` table with unique ids. They are far too slow for a full corpus; the
tests use them to verify the operators' output.
"""

_WORDS = r"""
words AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
)"""


def _ngram_ctes(width: int) -> str:
    return f"""{_WORDS},
windows AS (
    SELECT doc_id, unnest(starts) AS start,
           unnest([array_to_string(words[i:i + {width - 1}], ' ') FOR i IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - {width} + 2) AS starts FROM words)
)"""


BASE_RULE_COUNTS = rf"""
WITH {_ngram_ctes(5)},
repeated AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS word
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
),
lined AS (
    SELECT *, [l FOR l IN string_split(content, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
              AS lines
    FROM words
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeats, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined
LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS repeats FROM repeated GROUP BY 1) USING (doc_id)
"""

WORD_PAIR_COMPONENTS = rf"""
WITH RECURSIVE {_ngram_ctes(2)},
shingles AS (
    SELECT DISTINCT doc_id,
           translate(phrase, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM (SELECT doc_id, phrase FROM windows
          UNION ALL SELECT doc_id, words[1] FROM words WHERE len(words) = 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b
    FROM sized a JOIN sized b
      ON a.shingle = b.shingle AND 5 * least(a.size, b.size) >= 4 * greatest(a.size, b.size)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id = component_id AS kept
FROM (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY 1)
LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id)
"""

WORDS_OUTSIDE_REPEATS = rf"""
WITH {_ngram_ctes(50)},
removed AS (
    SELECT DISTINCT doc_id, unnest(range(start, start + 50)) AS place
    FROM (SELECT * FROM windows QUALIFY min(doc_id) OVER (PARTITION BY phrase) < doc_id)
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM words)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM words LEFT JOIN kept USING (doc_id)
"""
