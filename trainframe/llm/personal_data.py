"""Redact personal data and the correlated terms that could disclose it.

Each identifier in the corpus is a protected entity c with information content
IC(c) = -log P(c). A term t discloses PMI(c; t) = log(P(c | t) / P(c)) of that information, where
probabilities are relative document frequencies. A term that reaches the disclosure threshold is
generalised to a broader term below the threshold, or redacted if there is none (Sanchez and Batet,
2016). The implementation uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trainframe.llm.corpus import (
    let_bind,
    select_id_and_text,
    valid_utf8_text,
    with_group_aggregates,
)
from trainframe.operators.distribution import salted_join
from trainframe.workspace import stage_parquet

REDACTION_PLACEHOLDER = "[REDACTED]"

_LETTER_PATTERN = r"[a-z\p{L}\p{M}]"
_TERM_PATTERN = f"{_LETTER_PATTERN}++"
_TERM_BUCKETS = 256

_BYTES_PER_CODE_POINT = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class IdentifierRule:
    """A regex rule for detecting one kind of identifier.

    Matches that fail `is_valid` are dropped. Texts that do not contain `hint` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = F.isnotnull
    hint: str = ""


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_valid_octets(address: Column) -> Column:
    octet_pattern = r"\A0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\z"
    return F.forall(F.split(address, r"\."), lambda octet: octet.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        return F.when(index % 2 == 0, digit).otherwise(
            F.translate(digit, "0123456789", "0246813579")
        )

    def has_valid_length_and_checksum(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(
            terms, F.lit(0), lambda acc, term: acc + term.cast("int")
        )
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let_bind(_extract_digits(value), has_valid_length_and_checksum)


def _is_phone_number(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_LOCAL = "[A-Za-z0-9._%+-]"
_LABEL = "[A-Za-z0-9-]++"

# Possessive quantifiers prevent backtracking, and lookbehinds prevent retrying inside a run that
# already failed. The patterns match the same text as their plain forms, in linear time and
# constant stack space.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}(?:\.{_LABEL})++", hint="@"
    ),
    IdentifierRule(
        "ip", r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}", _has_valid_octets
    ),
    IdentifierRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    IdentifierRule("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, hint="+"),
)


def make_named_entity_rule(kind: str, names: Sequence[str]) -> IdentifierRule:
    """Build a case-insensitive, whole-word rule for `names`, such as people or diagnoses."""
    if not names or not all(names):
        raise ValueError("names are needed, and none may be empty")
    alternation = "|".join(map(re.escape, sorted(names, key=len, reverse=True)))
    return IdentifierRule(kind, rf"(?iu)(?<!\p{{L}})(?:{alternation})(?!\p{{L}})")


def find_identifiers(
    text: Column, rules: Sequence[IdentifierRule] = IDENTIFIER_RULES
) -> Column:
    """Return an array of (start, rank, end, kind, value), where `rank` is the index in `rules`."""

    def apply_rule(rank: int, rule: IdentifierRule) -> Column:
        def label_span(span: Column) -> Column:
            kind = F.lit(rule.kind).alias("kind")
            start, end, value = (
                span[name].alias(name) for name in ("start", "end", "value")
            )
            return F.struct(start, F.lit(rank).alias("rank"), end, kind, value)

        matches = match_spans(text, rule.pattern)
        valid_matches = F.filter(matches, lambda span: rule.is_valid(span["value"]))
        contains_hint = text.contains(rule.hint)
        return F.when(contains_hint, F.transform(valid_matches, label_span)).otherwise(
            F.array()
        )

    return F.concat(*[apply_rule(*ranked_rule) for ranked_rule in enumerate(rules)])


@dataclass(frozen=True)
class RedactionPolicy:
    """The identifiers to protect and the disclosure threshold for correlated terms.

    A term is a case-insensitive run of letters. It co-occurs with an entity in every document that
    contains both, and is disclosing if its PMI is at least `disclosure` times the entity's
    information content. There is no minimum support, so a rare word that co-occurs with an
    identifier by chance in a single document is also sanitised.
    """

    identifiers: Sequence[IdentifierRule] = IDENTIFIER_RULES
    disclosure: float = 0.9


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's identifier counts, a hash of their offsets, and all sanitised spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kinds = [rule.kind for rule in IDENTIFIER_RULES]
    return find_personal_data(docs).select(
        "doc_id",
        *[
            F.array_size(filter_spans_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        F.sha2(format_spans(filter_spans_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def find_personal_data(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return doc_id, `spans` and the sanitised `text` for each row, treating null text as empty.

    Each span is (start, rank, end, kind, replacement), with offsets in code points. Spans are
    sorted by start and then by the `rank` of their kind. Identifiers are generalised to their kind.
    Disclosing terms (kind 'term') are sanitised throughout the documents in which they co-occur
    with their entity, so documents without identifiers are unchanged. The optional `taxonomy` maps
    each `term` to a `broader` one.

    Rows with the same id count as one mention of an entity and share their disclosing terms. In
    rows with a null id, only identifiers are sanitised.
    """
    spans_df = _with_spans(docs, select_id_and_text(docs), policy, taxonomy)
    return spans_df.select(
        "doc_id", "spans", replace_spans(F.col("text"), F.col("spans")).alias("text")
    )


def sanitise(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Sanitise `text` as in `find_personal_data`, preserving all rows, columns and null texts."""
    passthrough_cols = [docs[f"`{name}`"] for name in docs.columns if name != "text"]
    prepared_df = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        valid_utf8_text().alias("text"),
        F.isnull("text").alias("was_null"),
        F.struct(*passthrough_cols).alias("others"),
    )
    text = F.when(~F.col("was_null"), replace_spans(F.col("text"), F.col("spans")))
    return _with_spans(docs, prepared_df, policy, taxonomy).select(
        *[
            (text if name == "text" else F.col("others")[name]).alias(name)
            for name in docs.columns
        ]
    )


def find_disclosing_terms(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    taxonomy: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, term, replacement) for lowercased terms disclosing an entity in that document."""
    texts = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    rows_per_id = texts.groupBy("doc_id").count()
    n_docs = rows_per_id.count()

    def is_disclosing(joint_count_col: str, term_count_col: str) -> Column:
        information_content = F.ln(n_docs / F.col("n_entity"))
        pmi = information_content + F.ln(F.col(joint_count_col) / F.col(term_count_col))
        return (pmi > 0) & (pmi >= policy.disclosure * information_content)

    # All counts are over distinct ids, but only rows with a duplicate id need a shuffle to
    # deduplicate their terms.
    duplicate_ids = stage_parquet(
        rows_per_id.filter(F.col("count") > 1).select("doc_id"), "shared-ids"
    )
    term_col = F.explode(_extract_distinct_terms(F.col("text"))).alias("term")
    unique_id_terms = texts.join(duplicate_ids, "doc_id", "left_anti").select(
        "doc_id", term_col
    )
    duplicate_id_terms = (
        texts.join(duplicate_ids, "doc_id", "left_semi")
        .select("doc_id", term_col)
        .distinct()
    )
    doc_frequencies = (
        unique_id_terms.unionByName(duplicate_id_terms)
        .groupBy("term")
        .agg(F.count("*").alias("n_term"))
    )
    doc_frequencies = stage_parquet(doc_frequencies, "term-counts")

    pii_docs = stage_parquet(
        _extract_entities_and_terms(texts, policy), "personal-documents"
    )
    mentions = pii_docs.select(
        "doc_id", F.explode("entities").alias("entity")
    ).distinct()
    # Entities that occur in the same set of documents have the same disclosing terms. Scoring them
    # as one entity avoids, for example, a cross join of every address and name in an address list.
    doc_set_hashes = [
        F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")).alias(seed) for seed in ("a", "b")
    ]
    aggregates = {"n_entity": F.count("*"), "documents": F.struct(*doc_set_hashes)}
    mentions = with_group_aggregates(mentions, "entity", "doc_id", **aggregates)
    mentions = mentions.select("doc_id", F.col("documents").alias("entity"), "n_entity")
    mentions = stage_parquet(mentions.distinct(), "mentions")

    # PMI is highest when a term occurs in all of an entity's documents. Prune pairs whose term is
    # too frequent to reach the threshold even at that upper bound; this does not affect the result.
    terms = pii_docs.select("doc_id", F.explode("terms").alias("term"))
    pairs = (
        salted_join(terms, doc_frequencies, "term", ["doc_id"])
        .join(mentions.hint("merge"), "doc_id")
        .filter(is_disclosing("n_entity", "n_term"))
        .distinct()
    )
    pairs = stage_parquet(pairs, "pairs").withColumn("pair", F.struct("entity", "term"))
    pair_counts = with_group_aggregates(
        pairs, "pair", "doc_id", n_both=F.count("*")
    ).drop("pair")
    disclosing_df = pair_counts.filter(is_disclosing("n_both", "n_term"))
    if taxonomy is None:
        return disclosing_df.select(
            "doc_id", "term", F.lit(REDACTION_PLACEHOLDER).alias("replacement")
        ).distinct()
    disclosing_df = stage_parquet(disclosing_df, "disclosing-terms")
    disclosing_df = _with_broader_terms(
        disclosing_df, mentions, terms, doc_frequencies, taxonomy
    )
    is_safe = F.bool_and(~is_disclosing("n_both_broader", "n_broader"))
    replacement = F.when(is_safe, F.min("broader")).otherwise(REDACTION_PLACEHOLDER)
    return disclosing_df.groupBy("doc_id", "term").agg(replacement.alias("replacement"))


def _extract_distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _extract_entities_and_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return (doc_id, entities, terms) over the full text of each row containing an identifier."""

    def entity_key(span: Column) -> Column:
        return F.md5(F.concat_ws(":", span["kind"], F.lower(span["value"])))

    def build_record(spans: Column) -> Column:
        entities = F.array_distinct(F.transform(spans, entity_key)).alias("entities")
        terms = _extract_distinct_terms(F.col("text")).alias("terms")
        return F.when(F.array_size(spans) > 0, F.array(F.struct(entities, terms)))

    records = let_bind(
        find_identifiers(F.col("text"), policy.identifiers), build_record
    )
    return texts.select("doc_id", F.inline(records))


def _with_broader_terms(
    disclosing_df: DataFrame,
    mentions: DataFrame,
    terms: DataFrame,
    doc_frequencies: DataFrame,
    taxonomy: DataFrame,
) -> DataFrame:
    """Add each term's `broader` term, with counts that give an upper bound on its disclosure.

    A broader term's document frequency is estimated as that of its most frequent child term.
    """
    normalised = taxonomy.select(F.lower("term").alias("term"), "broader").dropna()
    parents = stage_parquet(
        normalised.groupBy("term").agg(F.min("broader").alias("broader")), "taxonomy"
    )
    broader_counts = (
        parents.join(doc_frequencies, "term").groupBy("broader").agg(F.max("n_term"))
    )
    pair = F.struct("entity", "broader")
    doc_broader_terms = (
        salted_join(terms, parents, "term", ["doc_id"])
        .select("doc_id", "broader")
        .distinct()
    )
    cooccurrences = doc_broader_terms.join(mentions.hint("merge"), "doc_id").select(
        pair.alias("pair")
    )
    cooccurrences = cooccurrences.groupBy("pair").agg(
        F.count("*").alias("n_both_broader")
    )
    disclosing_df = stage_parquet(
        salted_join(disclosing_df, parents, "term", ["doc_id"], "left"), "broader-terms"
    )
    disclosing_df = salted_join(
        disclosing_df,
        broader_counts.toDF("broader", "n_broader"),
        "broader",
        ["doc_id"],
        "left",
    )
    return salted_join(
        disclosing_df.withColumn("pair", pair),
        cooccurrences,
        "pair",
        ["doc_id"],
        "left",
    )


def _with_spans(
    docs: DataFrame,
    target_df: DataFrame,
    policy: RedactionPolicy,
    taxonomy: DataFrame | None,
) -> DataFrame:
    # Spark map lookups are linear scans, so hash-bucket the terms into a nested map to keep
    # lookups fast for long texts.
    def term_bucket(term: Column) -> Column:
        return F.pmod(F.hash(term), _TERM_BUCKETS)

    replacement_maps = (
        find_disclosing_terms(docs, policy, taxonomy)
        .groupBy("doc_id", term_bucket(F.col("term")).alias("bucket"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("term", "replacement"))).alias(
                "terms"
            )
        )
        .groupBy("doc_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias(
                "risky"
            )
        )
    )

    def build_span(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        values = match["start"], rank, match["end"], kind, replacement
        names = "start", "rank", "end", "kind", "replacement"
        return F.struct(*[value.alias(name) for value, name in zip(values, names)])

    def to_identifier_span(match: Column) -> Column:
        placeholder = F.concat(F.lit("["), F.upper(match["kind"]), F.lit("]"))
        return build_span(match, match["rank"], match["kind"], placeholder)

    def to_term_span(match: Column) -> Column:
        term = F.lower(match["value"])
        replacement = F.try_element_at(
            F.try_element_at("risky", term_bucket(term)), term
        )
        return build_span(
            match, F.lit(len(policy.identifiers)), F.lit("term"), replacement
        )

    identifier_spans = F.transform(
        find_identifiers(F.col("text"), policy.identifiers), to_identifier_span
    )
    word_spans = F.transform(match_spans(F.col("text"), _TERM_PATTERN), to_term_span)
    term_spans = F.when(
        F.isnotnull("risky"),
        F.filter(word_spans, lambda s: s["replacement"].isNotNull()),
    )
    spans = F.sort_array(F.concat(identifier_spans, term_spans.otherwise(F.array())))
    joined_df = target_df.join(
        stage_parquet(replacement_maps, "risky-terms").hint("merge"), "doc_id", "left"
    )
    return joined_df.withColumn("spans", spans)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute prefix sums or maxima of an array of non-negative integers (Hillis-Steele scan)."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda n, index: combine(n, _get_or_zero(acc, index - stride))
        )

    def scan(values: Column) -> Column:
        last_step = F.log2(F.array_size(values) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), values, scan_step)

    return let_bind(numbers.cast("array<int>"), scan)


def match_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern` as an array of (start, end, value)."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.array_size(values))
        segment_lengths = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values, prefix_scan(segment_lengths, lambda a, b: a + b), _span_from_end
        )
        return F.when(F.array_size(values) > 0, spans).otherwise(F.array())

    return let_bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def encode_utf32(text: Column) -> Column:
    """Encode text as fixed-width UTF-32 so that `slice_utf32` can slice it without scanning."""
    return F.encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    width = _BYTES_PER_CODE_POINT
    sliced = F.substring(
        encoded, width * start + 1, width * F.greatest(end - start, F.lit(0))
    )
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), sliced), "UTF-32")


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in `text` with its `replacement`. Spans must be sorted by `start`.

    A span that starts inside an earlier one only extends the removed range; its own replacement
    is not inserted.
    """

    def rebuild_text(encoded: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            previous_end = _get_or_zero(max_ends, index - 1)
            segment = F.concat(
                slice_utf32(encoded, previous_end, span["start"]), span["replacement"]
            )
            return F.when(span["start"] >= previous_end, segment)

        tail = F.substr(text, F.element_at(max_ends, -1) + 1)
        return F.concat_ws("", F.transform(spans, build_segment), tail)

    ends = prefix_scan(spans["end"], lambda a, b: F.greatest(a, b))
    rewritten = let_bind(
        encode_utf32(text),
        lambda encoded: let_bind(
            ends, lambda max_ends: rebuild_text(encoded, max_ends)
        ),
    )
    return F.when(F.array_size(spans) > 0, rewritten).otherwise(text)


def _get_or_zero(numbers: Column, index: Column) -> Column:
    return F.coalesce(F.get(numbers, index), F.lit(0))


def _span_from_end(value: Column, end: Column) -> Column:
    return F.struct(
        (end - F.length(value)).alias("start"), end.alias("end"), value.alias("value")
    )
