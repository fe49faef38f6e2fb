"""Known PII formats are matched exactly, and their contexts bootstrap detection of others. All PII is synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
)
from waybill.llm.personal_data import BootstrapConfig, find_personal_data, redact
from waybill.llm.queries import personal_data_report


def extract_digits(value):
    return [int(character) for character in value if character in "0123456789"]


def is_card(value):
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"..--  @@+(_\né\U0001f600",
    *[
        "ann",
        "a@b.cc",
        "1",
        "25",
        "256",
        "000000000001",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ],
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_redacted_texts(docs, **options):
    annotated_df = find_personal_data(docs, **options).documents
    return [
        text
        for _, text in sorted(
            annotated_df.select(
                "doc_id", redact(F.col("text"), F.col("spans"))
            ).collect()
        )
    ]


def test_known_formats_match_reference_regexes_on_dense_random_texts(crowded):
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=40)) for seed in range(400)
    ]
    annotated_df = find_personal_data(
        documents(crowded, texts), bootstrap=BootstrapConfig(iterations=1)
    ).documents
    assert not uses_python_udf(annotated_df)
    rows = annotated_df.collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [
            tuple(span) for span in row.spans if span.kind in REFERENCE_FORMATS
        ] == reference_spans(row.text)


def test_bootstrap_learns_new_patterns_from_discovered_identifiers(spark):
    seeds = [f"Reach me at user{n}@example.org" for n in range(60)]
    first_pass = [f"Reach me at KX-{n:04}" for n in range(3)] + [
        f"Write to KX-{n:04}" for n in range(3)
    ]
    second_pass = [f"Write to user{n}@example.org" for n in range(8)] + [
        "Write to QQ77123"
    ]
    negatives = [f"It weighs {n:06} grams" for n in range(30)] + [
        "It weighs 10.0.0.1 grams"
    ] * 200
    docs = documents(
        spark,
        [
            second_pass[-1],
            first_pass[0],
            negatives[0],
            *seeds,
            *first_pass,
            *second_pass,
            *negatives,
        ],
    )
    expected_first_pass = [
        "Write to QQ77123",
        "Reach me at <identifier>",
        "It weighs 000000 grams",
    ]
    assert (
        collect_redacted_texts(docs, bootstrap=BootstrapConfig(iterations=1))[:3]
        == expected_first_pass
    )
    assert collect_redacted_texts(docs)[:3] == [
        "Write to <identifier>",
        *expected_first_pass[1:],
    ]


def test_learns_patterns_from_user_provided_seeds(spark):
    docs = documents(spark, [f"Badge no. B{n:05}" for n in range(12)])
    seeds = documents(spark, [f"B{n:05}" for n in range(11)]).select(
        F.col("text").alias("value")
    )
    findings = find_personal_data(docs, seeds, BootstrapConfig(iterations=1))
    assert {row.pattern for row in findings.patterns.collect()} == {
        "no. {}",
        "badge no. {}",
    }
    assert {tuple(row.spans) for row in findings.documents.collect()} == {
        (("identifier", 10, 16),)
    }


def test_redacts_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "Version 2.0 has none.": "Version 2.0 has none.",
        "﻿\U0001f600 a@b.cc﻿ é": "﻿\U0001f600 <email>﻿ é",
        "root@10.0.0.1, 10.0.0.2": "<email>, <ip>",
        'token = "f00dfeed1234"': 'token = "<secret>"',
        "elsewhere f00dfeed1234": "elsewhere <identifier>",
    }
    assert collect_redacted_texts(
        documents(spark, list(cases)), bootstrap=BootstrapConfig(iterations=1)
    ) == list(cases.values())


def test_redacts_whole_secrets_without_propagating_numeric_values(spark):
    cases = {
        "api_key = abcdEFGH12/ijkl+MNOPqrst": "api_key = <secret>",
        "password: hunterpass and more": "password: <secret> and more",
        '{"Secret": "two words", "passwd": ""}': '{"Secret": "<secret>", "passwd": ""}',
        "token='x' ": "token='<secret>' ",
        "Her secret: she knew": "Her secret: she knew",
        "max token: 100000 or token=2031-01-05": "max token: <secret> or token=<secret>",
        "The town has 100000 people since 2031-01-05": "The town has 100000 people since 2031-01-05",
    }
    assert (
        collect_redacted_texts(documents(spark, [*cases] * 3)) == [*cases.values()] * 3
    )


def test_generic_context_word_is_not_learned_as_pattern(spark):
    seeds = [
        f"a friend of user{n}@example.org, mail: user{n}@example.org" for n in range(20)
    ]
    texts = ["a total of 1234567", *seeds, *["Out of sight, one of them"] * 150]
    findings = find_personal_data(documents(spark, texts))
    assert {"mail: {}", "friend of {}", "of {}"} - {
        row.pattern for row in findings.patterns.collect()
    } == {"of {}"}
    assert findings.documents.filter("doc_id = 0").first().spans == []


def test_pattern_confidences_match_python_reference(crowded):
    rng = random.Random(4)
    config = BootstrapConfig(iterations=3, min_confidence=0.55)
    values = [f"user{n}@example.org" for n in range(30)] + [
        f"KX-{n:04}" for n in range(20)
    ]
    graph = {
        f"{word} {{}}": rng.sample(values[offset:], 14)
        for offset, word in enumerate("abcdefghijklmnopqrs")
    }
    scores, history = dict.fromkeys(values[:30], 1.0), []
    for _ in range(config.iterations):
        confidences = {
            pattern: sum(scores.get(value, 0) for value in matches)
            / (14 + config.doubt)
            for pattern, matches in graph.items()
        }
        history.append(
            {
                pattern: confidence
                for pattern, confidence in confidences.items()
                if confidence >= config.min_confidence
            }
        )
        for pattern, confidence in history[-1].items():
            scores |= {
                value: max(scores.get(value, 0), confidence * config.decay)
                for value in graph[pattern]
            }
    docs = documents(
        crowded,
        [
            pattern.format(value)
            for pattern, matches in graph.items()
            for value in matches
        ],
    )
    patterns_df = find_personal_data(docs, bootstrap=config).patterns
    assert {
        row.pattern: row.confidence for row in patterns_df.collect()
    } == pytest.approx(history[-1])
    assert 0 < len(history[0]) < len(history[-1])


def test_detects_spans_per_row_for_edge_cases_and_long_repetitive_texts(spark):
    long_texts = [
        "1" * 100_000,
        "1 " * 50_000 + "1a",
        "a" * 100_000 + "@",
        "a." * 50_000 + " 1",
        "+1" + " " * 100_000,
    ]
    expected = {
        **dict.fromkeys([*EDGE_CASE_TEXTS, *long_texts], 0),
        "x@" + "a." * 50_000: 1,
        "1.2.3.4, " * 10_000: 10_000,
    }
    docs = with_conflicting_columns(
        documents(
            spark, [*expected] * 2, ids=[None] * len(expected) + [1] * len(expected)
        )
    )
    docs = docs.union(docs).withColumn("spans", F.lit("replaced"))
    annotated_df = find_personal_data(
        docs, bootstrap=BootstrapConfig(iterations=1)
    ).documents
    assert annotated_df.columns == docs.columns
    rows = annotated_df.select("text", F.size("spans"), "key").collect()
    assert len(rows) == 4 * len(expected)
    assert all(
        (span_count, key) == (expected[text], "key") for text, span_count, key in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_redacted_texts(
            documents(spark, []), bootstrap=BootstrapConfig(iterations=1)
        )
        == []
    )


def test_job_reports_every_document(spark, sample_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_rows(sample_dir, "documents")}
    rows = personal_data_report(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span)) for span in reference_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
