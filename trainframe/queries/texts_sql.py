"""DuckDB SQL defining the expected results of the review text queries."""

from __future__ import annotations

_HAN_RANGE = r"\x{4E00}-\x{9FA5}"
_WHITE_SPACE = (
    r"\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)

_TEXTS_CTE = f"""
texts AS (
    SELECT review_id, hotel_id, label AS raw_label,
           CASE WHEN label IN ('negative', '负面', '0') THEN 0
                WHEN label IN ('positive', '正面', '1') THEN 1 END::BIGINT AS label,
           trim(regexp_replace(
               regexp_replace(coalesce(review, ''), '[^{_HAN_RANGE}a-zA-Z{_WHITE_SPACE}]', '', 'g'),
               '[{_WHITE_SPACE}]+', ' ', 'g')) AS cleaned
    FROM reviews)"""

# Segment each Han run by right-to-left dynamic programming. `best[k]` holds the score and first
# token length of the most probable segmentation of the suffix starting k characters ahead. The
# recursive `walk` CTE then follows those lengths from the start to recover the tokens.
_TOKENS_CTE = f"""{_TEXTS_CTE},
words AS (SELECT word, max(freq) AS freq FROM lexicon WHERE freq > 0 GROUP BY word),
pieces AS (
    SELECT review_id, generate_subscripts(found, 1) AS piece_no, unnest(found) AS run
    FROM (SELECT *, regexp_extract_all(cleaned, '[{_HAN_RANGE}]+|[a-zA-Z]+| ') AS found FROM texts)),
places AS (
    SELECT run, unnest(generate_series(1, length(run))) AS place
    FROM (SELECT DISTINCT run FROM pieces WHERE regexp_matches(run, '[{_HAN_RANGE}]'))),
substrings AS (
    SELECT run, place, size, substr(run, place, size) AS word
    FROM places, (SELECT length(word) AS size FROM words UNION SELECT 1)
    WHERE place + size - 1 <= length(run)),
options AS (
    SELECT run, place, list({{
        'score': ln(coalesce(freq, 1) / (SELECT coalesce(sum(freq), 1) FROM words)), 'size': size
    }} ORDER BY size DESC) AS choices
    FROM substrings LEFT JOIN words USING (word) WHERE size = 1 OR freq IS NOT NULL
    GROUP BY run, place),
readings AS (
    SELECT run, list_reduce(
        list(choices ORDER BY place DESC),
        lambda best, choices: list_transform(
            [list_transform(choices, lambda c: c.score + best[c.size].score)],
            lambda sums: {{
                'score': list_max(sums),
                'size': list_filter(choices, lambda c, i: sums[i] >= list_max(sums) - 1e-9)[1].size
            }}) || best,
        [{{'score': 0::DOUBLE, 'size': 0::BIGINT}}]) AS best
    FROM options GROUP BY run),
walk(run, place, sizes) AS (
    SELECT run, 1::BIGINT, list_transform(best, lambda b: b.size) FROM readings
    UNION ALL
    SELECT run, place + sizes[1], sizes[sizes[1] + 1:] FROM walk
    WHERE place + sizes[1] <= length(run)),
tokens AS (
    SELECT review_id, coalesce(substr(run, place, sizes[1]), run) AS token,
           row_number() OVER (PARTITION BY review_id ORDER BY piece_no, place) - 1 AS position
    FROM pieces LEFT JOIN walk USING (run)),
counts AS (
    SELECT token, count(*) AS freq, min(review_id) AS first_review_id,
           arg_min(position, (review_id, position))::INT AS first_position
    FROM tokens GROUP BY token)"""

_ENCODED_CTE = f"""{_TOKENS_CTE},
looked_up AS (
    SELECT review_id, list(coalesce(token_index, 1) ORDER BY position) AS ids,
           list(if(token_index IS NULL, '<unk>', token) ORDER BY position) AS known
    FROM tokens LEFT JOIN saved_vocab USING (token) GROUP BY review_id),
encoded AS (
    SELECT review_id, hotel_id, label, coalesce(ids, []) AS whole,
           list_resize(whole, 60, 0)::FLOAT[] AS padded, coalesce(known, [])[:60] AS seen
    FROM texts LEFT JOIN looked_up USING (review_id))"""

SENTIMENT_LABEL_MAP = f"WITH {_TEXTS_CTE} SELECT review_id, raw_label, label FROM texts"

REVIEW_TEXT_CLEAN = f"WITH {_TEXTS_CTE} SELECT review_id, cleaned FROM texts"

REVIEW_CHAR_TOKENIZE = f"""
WITH {_TEXTS_CTE}
SELECT review_id, regexp_extract_all(cleaned, '[a-zA-Z]+|.') AS tokens, len(tokens)::INT AS n_tokens
FROM texts"""

REVIEW_WORD_SEGMENT = f"""
WITH RECURSIVE {_TOKENS_CTE}
SELECT review_id, coalesce(list(token ORDER BY position) FILTER (token IS NOT NULL), []) AS tokens,
       count(token)::INT AS n_tokens
FROM texts LEFT JOIN tokens USING (review_id) GROUP BY review_id"""

REVIEW_TOKEN_COUNTS = f"WITH RECURSIVE {_TOKENS_CTE} SELECT token, freq FROM counts"

REVIEW_TOKEN_STATISTICS = (
    f"WITH RECURSIVE {_TOKENS_CTE} SELECT *, freq >= 2 AS in_vocab FROM counts"
)

REVIEW_VOCAB_BUILD = f"""
WITH RECURSIVE {_TOKENS_CTE}
SELECT token, 1 + row_number() OVER (ORDER BY first_review_id, first_position) AS token_index, freq
FROM counts WHERE freq >= 2
UNION ALL VALUES ('<pad>', 0, 0), ('<unk>', 1, 0)"""

REVIEW_VOCAB_MERGE = f"""
WITH RECURSIVE {_TOKENS_CTE}
SELECT token, token_index, coalesce(freq, 0) AS freq, false AS is_new
FROM saved_vocab LEFT JOIN counts USING (token)
UNION ALL
SELECT token, (SELECT max(token_index) FROM saved_vocab)
           + row_number() OVER (ORDER BY first_review_id, first_position), freq, true
FROM counts ANTI JOIN saved_vocab USING (token) WHERE freq >= 2"""

REVIEW_TOKENS_TO_INDEXES = f"""
WITH RECURSIVE {_ENCODED_CTE}
SELECT review_id, whole AS indexes, len(list_filter(whole, lambda i: i = 1))::INT AS n_unknown
FROM encoded"""

REVIEW_PADDED_SEQUENCES = f"""
WITH RECURSIVE {_ENCODED_CTE}
SELECT review_id, padded AS indexes, len(whole) > 60 AS truncated FROM encoded"""

REVIEW_INDEXES_TO_TOKENS = f"""
WITH RECURSIVE {_ENCODED_CTE}
SELECT review_id, list_resize(seen, 60, '<pad>') AS tokens,
       coalesce(array_to_string(seen, ''), '') AS decoded
FROM encoded"""

ENCODING_COVERAGE_BY_HOTEL = f"""
WITH RECURSIVE {_ENCODED_CTE}
SELECT hotel_id, label, count(*) AS n_reviews, sum(len(whole))::BIGINT AS n_tokens,
       count(*) FILTER (len(whole) > 60) AS n_truncated,
       sum(len(list_filter(padded, lambda i: i = 0)))::BIGINT AS n_pad,
       sum(len(list_filter(padded, lambda i: i = 1)))::BIGINT AS n_unk
FROM encoded GROUP BY hotel_id, label"""
