"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
import regex
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, create_corpus_df, random_words
from trainframe.llm.personal_data import (
    IDENTIFIER_RULES,
    RedactionPolicy,
    find_disclosing_terms,
    find_personal_data,
    make_named_entity_rule,
    personal_data_report,
    sanitise,
)
from trainframe.operators.distribution import create_small_table

CLINICAL_ROWS = [
    (1, "😀 Write to Zorblat at z@ex.org. The patient has xenopox. ZORBLAT is well."),
    (2, "The patient Zorblat (Z@ex.org) has xenopox"),
    (3, "Quimby, the patient, is at 10.0.0.1 and q1.2.3.4@ex.org"),
    *[
        (n, "Write to the patient, who is at home and has flu but is well")
        for n in range(4, 40)
    ],
]


def collect_texts_by_id(docs_df) -> dict[int, str]:
    return {row.doc_id: row.text for row in docs_df.collect()}


def test_identifier_spans_match_reference_patterns(spark):
    fragments = [
        *"a1..@- +(é😀\n",
        "b.co",
        "1.2.3.4",
        "0255.",
        "256",
        "4111 1111-1111 1111",
    ]
    fragments += ["+1 (555) 010-0199", "x@y.z", "0" * 12]
    rng = random.Random(6)
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(25)))) for n in range(1500)
    ]
    rows += [(2000, "a@b.c " * 5000), (2001, "a@b" + ".c" * 20_000), *EDGE_CASE_ROWS]
    spans_df = find_personal_data(create_corpus_df(spark, rows)).select(
        "doc_id", F.inline("spans")
    )
    expected = [
        (doc_id, *span) for doc_id, text in rows for span in plain.identifiers(text)
    ]
    identifiers_df = spans_df.where(F.col("kind") != "term").select(
        "doc_id", "kind", "start", "end"
    )
    assert_same_rows(identifiers_df, expected)


def test_redacts_only_disclosing_terms(spark):
    assert collect_texts_by_id(
        sanitise(create_corpus_df(spark, CLINICAL_ROWS))
    ) == dict(CLINICAL_ROWS) | {
        1: "😀 Write to [REDACTED] at [EMAIL]. The patient has [REDACTED]. [REDACTED] is well.",
        2: "The patient [REDACTED] ([EMAIL]) has [REDACTED]",
        3: "[REDACTED], the patient, is at [IP] and [EMAIL]",
    }


def test_redacts_terms_regardless_of_distance_from_identifier(spark):
    body = "The patient is at home and is well. " * 30
    rows = [(n, f"Vexley, {body}v@ex.org") for n in (50, 51, 51)]
    # "Thrum" is adjacent to the email address in only two of the ten documents containing both.
    rows += [(n, f"Thrum, {body * (n > 61)}t@ex.org") for n in range(60, 70)]
    texts = collect_texts_by_id(
        sanitise(create_corpus_df(spark, [*CLINICAL_ROWS, *rows]))
    )
    assert texts[50] == texts[51] == texts[69] == f"[REDACTED], {body}[EMAIL]"
    assert texts[60] == "[REDACTED], [EMAIL]"


def test_disclosing_terms_match_all_pairs_reference(spark, documents):
    terms_by_doc = defaultdict(set)
    docs_by_entity = defaultdict(set)
    for doc_id, text in documents:
        terms_by_doc[doc_id].update(
            regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())
        )
        for kind, start, end in plain.identifiers(text):
            docs_by_entity[kind, text[start:end].lower()].add(doc_id)
    doc_freq = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    expected = set()
    for doc_ids in docs_by_entity.values():
        info_content = math.log(len(terms_by_doc) / len(doc_ids))
        for term, joint_freq in Counter(
            term for doc_id in doc_ids for term in terms_by_doc[doc_id]
        ).items():
            if (
                info_content + math.log(joint_freq / doc_freq[term])
                >= 0.9 * info_content
            ):
                expected |= {
                    (doc_id, term) for doc_id in doc_ids if term in terms_by_doc[doc_id]
                }
    assert any({doc_id} in docs_by_entity.values() for doc_id, _ in expected)
    assert_same_rows(
        find_disclosing_terms(create_corpus_df(spark, documents)).select(
            "doc_id", "term"
        ),
        expected,
    )


@pytest.fixture(scope="module")
def planted(spark, documents) -> tuple[set, set, int]:
    """Inject a name and email into 100 documents; return their names, redacted terms and term count."""
    sampled_docs = random.Random(8).sample(documents, 100)
    names = {
        doc_id: "".join(random_words(3, n // 2))
        for n, (doc_id, _) in enumerate(sampled_docs)
    }
    injected_docs = {
        i: f"{text} {names[i]} {n // 2}@ex.org"
        for n, (i, text) in enumerate(sampled_docs)
    }
    term_rows = find_disclosing_terms(
        create_corpus_df(spark, (dict(documents) | injected_docs).items())
    ).collect()
    redacted = {
        (row.doc_id, row.term) for row in term_rows if row.doc_id in injected_docs
    }
    n_terms = sum(
        len(set(regex.findall(r"\p{L}+", text.lower())))
        for text in injected_docs.values()
    )
    return set(names.items()), redacted, n_terms


def test_redacts_all_injected_names(planted):
    names, redacted, _ = planted
    assert names <= redacted


@pytest.mark.xfail(
    strict=True, reason="by its counts, a word of one document looks like a name"
)
def test_redacts_under_one_percent_of_other_terms(planted):
    names, redacted, n_terms = planted
    assert len(redacted - names) < n_terms / 100


def test_disclosure_threshold_is_fraction_of_information_content(spark):
    # With 40 documents, the term's PMI with the entity is ln(2/3 * 20), which is 0.865 of the
    # entity's information content, ln(20).
    docs_df = create_corpus_df(spark, [*CLINICAL_ROWS, (40, "xenopox is rare")])
    for threshold, expected in ((0.86, "[REDACTED]"), (0.87, "xenopox")):
        texts = collect_texts_by_id(
            sanitise(docs_df, RedactionPolicy(disclosure=threshold))
        )
        assert texts[2].endswith(expected) and texts[40] == "xenopox is rare"


def test_generalises_terms_when_broader_term_is_not_disclosing(spark):
    taxonomy_rows = [
        ("Xenopox", "illness"),
        ("flu", "illness"),
        ("zorblat", "a Zorblatian"),
        (None, "x"),
    ]
    taxonomy_df = create_small_table(
        spark, taxonomy_rows, "term string, broader string"
    )
    policy = RedactionPolicy(
        [*IDENTIFIER_RULES, make_named_entity_rule("name", ["quimby"])]
    )
    texts = collect_texts_by_id(
        sanitise(create_corpus_df(spark, CLINICAL_ROWS), policy, taxonomy_df)
    )
    assert texts[2] == "The patient [REDACTED] ([EMAIL]) has illness"
    assert texts[3].startswith("[NAME], the patient")


def test_edge_case_rows_and_empty_input_are_unchanged(spark):
    for docs_df in (
        create_corpus_df(spark, EDGE_CASE_ROWS),
        create_corpus_df(spark, []),
    ):
        sanitised_df = sanitise(docs_df)
        assert sanitised_df.dtypes == docs_df.dtypes
        assert_same_rows(sanitised_df, docs_df)


def test_personal_data_report_matches_reference(spark, medium_dir, documents):
    report = {
        row.doc_id: row for row in personal_data_report(spark, medium_dir).collect()
    }
    for doc_id, text in documents:
        row, spans = report[doc_id], plain.identifiers(text)
        kinds = [span[0] for span in spans]
        span_strings = ["{}:{}:{}".format(*span) for span in spans]
        assert row[1:5] == tuple(map(kinds.count, ("email", "ip", "card", "phone")))
        assert row.base_sha256 == sha256(",".join(span_strings).encode()).hexdigest()
        assert {*span_strings} <= {*row.spans.split(",")} and bool(row.spans) == bool(
            span_strings
        )
    assert any("term:" in row.spans for row in report.values())


def test_redacts_only_identifiers_when_doc_id_is_null(spark):
    texts = collect_texts_by_id(
        sanitise(
            create_corpus_df(spark, [*CLINICAL_ROWS, (None, "Zorblat is at z@ex.org")])
        )
    )
    assert texts[None] == "Zorblat is at [EMAIL]"


def test_query_plans_contain_no_python_udfs(spark, plans_run):
    sanitise(create_corpus_df(spark, CLINICAL_ROWS)).explain()
    assert not regex.search("Python|Arrow|Pandas", plans_run())
