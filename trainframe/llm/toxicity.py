"""Toxicity scoring with a weighted lexicon, matched by Aho-Corasick on normalized text.

Normalization reverses common obfuscations, so that all spellings of a word compare equal. The
lexicon's terms, weights and threshold can be learned from labelled documents.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trainframe.llm.corpus import chunk_batches, select_id_and_text, valid_utf8_text
from trainframe.llm.hashing import LOWER_ALPHANUMERIC_TABLE
from trainframe.operators.distribution import SizedTable, arrow_schema, lookup_join
from trainframe.workspace import stage_parquet

# Every task builds an automaton of the whole lexicon. This allows about half a million terms.
MAX_LEXICON_BYTES = 20 * 2**20

_ASSESSMENT_SCHEMA = "n_words bigint, terms array<string>, density double, score double"
# Smoothing term added to every word count, so that short texts do not get extreme scores.
_PRIOR_WORDS = 50

# Maps each Latin letter to its lower-case Cyrillic, Greek and other homoglyphs.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "іιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Soft hyphen, zero-width space, non-joiner and joiner, word joiner and byte order mark.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Maps leetspeak digits and symbols to the letters they replace inside a word.
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")

_HOMOGLYPH_TO_LATIN = {
    glyph: latin for latin, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_HOMOGLYPH_TO_LATIN |= dict.fromkeys(_INVISIBLE_CHARS, "")
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\x7Fß-öø-ÿ]")
_LEET_SYMBOL_PATTERN = re.compile(r"[@!](?<=\w.)(?=\w)|\$(?<!\$\$)\$?(?!\$)")
_DIGITS_PATTERN = re.compile(r"[0-9]+")

_STEM_LENGTHS = range(4, 9)
# Log-likelihood ratio at which a term is equally likely to be a true or a false positive, given
# the large number of candidates tested.
_EVEN_ODDS_LOG_RATIO = 7.0
_MIN_EVIDENCE = 4.0
_MIN_TERM_STRENGTH = 0.5
_COMPETING_TERM_RATIO = 3


@dataclass(frozen=True)
class Lexicon:
    """Words and phrases with weights up to 1. A trailing `*` makes a term a prefix match.

    Matches inside one of the `exceptions` are ignored. A text whose weight per word equals
    `toxic_density` scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    toxic_density: float = 0.004


# Default for when no labels are available: common English insults and their harmless uses.
STARTER_LEXICON = Lexicon(
    {
        "asshole*": 1.0,
        "bastard*": 0.8,
        "bitch*": 1.0,
        "dumb": 0.4,
        "fuck*": 1.0,
        "go to hell": 0.8,
        "idiot*": 0.8,
        "imbecile*": 0.8,
        "jerk": 0.5,
        "kill yourself": 1.0,
        "loser*": 0.5,
        "moron*": 0.8,
        "scum": 0.8,
        "shut up": 0.5,
        "stupid": 0.5,
        "trash": 0.3,
    },
    (
        "bastard sword",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "soap scum",
        "trash can*",
    ),
)


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a lexicon learned without the 20% marked `held_out`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    lexicon = learn_lexicon(docs, labels.filter(~is_held_out()))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def is_held_out() -> Column:
    """Flag the deterministic 20% of ids whose labels are reserved for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def assess(text: Column, lexicon: Lexicon) -> Column:
    """Return a struct of `n_words`, the distinct matched `terms`, `density` and a `score` below 1.

    When several terms start at the same word, only the highest weight counts, once even on a tie.
    The density is the sum of weights divided by (word count + 50). A text with no matches scores 0.
    """
    result_type = pa.struct(arrow_schema(_ASSESSMENT_SCHEMA))

    @F.arrow_udf(_ASSESSMENT_SCHEMA)
    def assess_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.assess(text.as_py() or "") for text in texts], result_type
            )

    return assess_texts(text)


def score_toxicity(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Return `doc_id` and the `assess` fields for every input row, regardless of its id."""
    assessed = select_id_and_text(docs).select(
        "doc_id", assess(F.col("text"), lexicon).alias("found")
    )
    return assessed.select("doc_id", "found.*")


def drop_toxic(docs: DataFrame, lexicon: Lexicon = STARTER_LEXICON) -> DataFrame:
    """Keep the rows that score below 0.5. Rows are scored independently, without a shuffle."""
    return docs.filter(assess(valid_utf8_text(), lexicon)["score"] < 0.5)


class _LexiconMatcher:
    def __init__(self, lexicon: Lexicon):
        self._toxic_density = lexicon.toxic_density
        self._automaton = ahocorasick.Automaton()
        entries = [
            *lexicon.weights.items(),
            *[(phrase, None) for phrase in lexicon.exceptions],
        ]
        for term, weight in entries:
            if normalized := " ".join(fold(term)):
                key = f" {normalized}" if term.endswith("*") else f" {normalized} "
                self._automaton.add_word(key, (term, weight, len(key), len(normalized)))
        self._automaton.make_automaton()

    def assess(self, text: str) -> tuple[int, list[str], float, float]:
        words = fold(text)
        hits, exception_offsets = [], set()
        matches = (
            self._automaton.iter(f" {' '.join(words)} ") if self._automaton else ()
        )
        for end_index, (term, weight, key_length, length) in matches:
            start = end_index - key_length + 2
            if weight is None:
                exception_offsets.update(range(start, start + length))
            else:
                hits.append((weight, term, start, start + length))
        hits = sorted(
            hit for hit in hits if not exception_offsets.issuperset(range(*hit[2:]))
        )
        max_weight_by_start = {start: weight for weight, _, start, _ in hits}
        density = sum(max_weight_by_start.values()) / (len(words) + _PRIOR_WORDS)
        terms = sorted({term for _, term, _, _ in hits})
        return len(words), terms, density, density / (density + self._toxic_density)


def fold(text: str) -> list[str]:
    """Tokenize `text` into words, normalized so that obfuscated spellings compare equal.

    Normalizes compatibility forms, case, homoglyphs and invisible characters. Also decodes
    leetspeak: digits adjacent to a letter, `@` and `!` inside a word, and one or two `$`. Since 1
    may stand for i or l, those letters are merged. Accents are kept, as they distinguish words.
    """
    text = unicodedata.normalize("NFKC", text).lower()
    if not text.isascii():
        text = _NON_LATIN_PATTERN.sub(_normalize_homoglyph, text)
    if any(symbol in text for symbol in "@$!"):
        text = _LEET_SYMBOL_PATTERN.sub(
            lambda match: match[0].translate(_LEETSPEAK_TABLE), text
        )
    text = _DIGITS_PATTERN.sub(_normalize_leet_digits, text).replace("l", "i")
    return text.encode().translate(LOWER_ALPHANUMERIC_TABLE).decode().split()


def _normalize_homoglyph(match: re.Match) -> str:
    is_word_char = unicodedata.category(match[0])[0] in "LMN"
    return _HOMOGLYPH_TO_LATIN.get(match[0], match[0] if is_word_char else " ")


def _normalize_leet_digits(match: re.Match) -> str:
    text, (start, end) = match.string, match.span()
    has_adjacent_letter = (
        text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    )
    return match[0].translate(_LEETSPEAK_TABLE) if has_adjacent_letter else match[0]


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    start: Lexicon = STARTER_LEXICON,
    max_rows_per_class: int = 20_000,
) -> Lexicon:
    """Extend `start` with the normalized words and stems that predict toxic documents.

    `labels` has `doc_id` and `toxic`. Values other than 0 and 1 are ignored, and an id with both
    labels is toxic. The fit samples at most `max_rows_per_class` documents per class by id hash
    and deduplicates their texts. Returns `start` if either class is missing.

    A term's weight is its strength (the probability that it makes a text toxic) times the
    confidence that it is not a false positive. Each word contributes its highest-weighted term:
    the word itself if it is frequent enough, otherwise a stem. A word is dropped if every toxic
    text containing it also has a word with much stronger evidence, which excludes words that only
    co-occur with toxic ones. Terms are never dropped for their length or to save space: learned
    terms that exceed `MAX_LEXICON_BYTES` raise a `ValueError`.
    """
    sample = stage_parquet(
        _sample_labelled_docs(docs, labels, max_rows_per_class), "labelled-sample"
    )
    class_counts = dict(sample.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return start
    words = stage_parquet(_extract_distinct_words(sample), "sample-words")
    terms = F.explode(
        F.array_distinct(F.flatten(F.transform("words", _candidate_terms)))
    ).alias("term")
    candidates = _compute_term_weights(
        words.select("toxic", terms), class_counts[1] / sum(class_counts.values())
    )
    best_term = F.max(F.struct("weight", "narrowness", "term"))
    word_terms = (
        words.filter(F.col("toxic") == 1)
        .select("doc_id", F.explode("words").alias("word"))
        .select(
            "doc_id",
            "word",
            F.posexplode(_candidate_terms(F.col("word"))).alias("narrowness", "term"),
        )
    )
    selected = SizedTable.materialize(
        lookup_join(
            word_terms, SizedTable.materialize(candidates), "term", ["doc_id"], "inner"
        )
        .groupBy("doc_id", "word")
        .agg(best_term.alias("best"), F.max("evidence").alias("own"))
        .withColumn("rival", F.max("own").over(Window.partitionBy("doc_id")))
        .filter(F.col("own") * _COMPETING_TERM_RATIO >= F.col("rival"))
        .select("best.term", "best.weight")
        .distinct()
    )
    if selected.n_bytes > MAX_LEXICON_BYTES:
        raise ValueError(
            f"{selected.n_rows} terms are too many to match; lower max_rows_per_class"
        )
    lexicon = replace(
        start, weights={**start.weights, **dict(sorted(selected.frame.collect()))}
    )
    return replace(lexicon, toxic_density=_find_best_threshold(sample, lexicon))


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows_per_class: int
) -> DataFrame:
    labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
    doc_labels = labels_by_doc.agg(F.max("toxic").cast("int").alias("toxic"))
    clean, toxic = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows_per_class)
        for label in (0, 1)
    )
    sampled = select_id_and_text(docs).join(F.broadcast(clean.union(toxic)), "doc_id")
    return sampled.groupBy("toxic", "text").agg(F.min("doc_id").alias("doc_id"))


def _extract_distinct_words(sample: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            word_lists = [list({*fold(text)}) for text in chunk["text"].to_pylist()]
            column = pa.array(word_lists, pa.list_(pa.string()))
            yield chunk.select(["doc_id", "toxic"]).append_column("words", column)

    return sample.mapInArrow(tokenize, "doc_id bigint, toxic int, words array<string>")


def _candidate_terms(word: Column) -> Column:
    """Return the terms that would match a word, from its shortest stem to the word itself."""
    stems = [
        F.when(F.length(word) >= n, F.concat(F.substring(word, 1, n), F.lit("*")))
        for n in _STEM_LENGTHS
    ]
    return F.array_compact(F.array(*stems, word))


def _compute_term_weights(terms: DataFrame, base_rate: float) -> DataFrame:
    counts = terms.groupBy("term").agg(
        F.sum("toxic").alias("n_toxic"), F.count("*").alias("n")
    )
    n_toxic, n = F.col("n_toxic"), F.col("n")
    rate = n_toxic / n
    strength = (rate - base_rate) / (1 - base_rate)
    clean_log_ratio = F.zeroifnull((n - n_toxic) * F.ln((1 - rate) / (1 - base_rate)))
    evidence = n_toxic * F.ln(rate / base_rate) + clean_log_ratio
    weight = strength / (1 + F.exp(_EVEN_ODDS_LOG_RATIO - evidence))
    significant = counts.filter(
        (strength >= _MIN_TERM_STRENGTH) & (evidence >= _MIN_EVIDENCE)
    )
    return significant.select(
        "term", evidence.alias("evidence"), weight.alias("weight")
    )


def _find_best_threshold(sample: DataFrame, lexicon: Lexicon) -> float:
    """Return the density threshold with the fewest misclassified sample texts.

    Ties go to the threshold closest to the current one.
    """
    scored = sample.select("toxic", assess(F.col("text"), lexicon)["density"]).toArrow()
    toxic, density = (column.to_numpy() for column in scored.columns)
    factors = sorted(
        (2 ** (step / 4) for step in range(-8, 25)), key=lambda f: abs(math.log(f))
    )
    thresholds = [lexicon.toxic_density * factor for factor in factors]
    return min(
        thresholds,
        key=lambda threshold: np.count_nonzero((density >= threshold) != toxic),
    )
