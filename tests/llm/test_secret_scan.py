"""Secret scanning tests. All passwords, keys and tokens are dummy values."""

import hashlib
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from latebird.llm import queries, randomness, secret_scan
from latebird.sources.tables import read_table
from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tests.support import index_by_key, physical_plan, sample_dir, table, values

BASE62 = string.digits + string.ascii_letters


def find_secrets_with_regex(text: str | None) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_secrets_with_spark(spark, texts) -> list[list[tuple[str, int, int]]]:
    rows_by_id = index_by_key(
        secret_scan.scan(with_conflicting_columns(documents(spark, texts))), "doc_id"
    )
    return [
        [(s.kind, s.start, s.end) for s in rows_by_id[i].secrets]
        for i in range(len(texts))
    ]


def make_fuzz_texts() -> list[str | None]:
    rng = random.Random(0)
    fragments = [
        "TOKEN",
        "api_key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        " ",
        "'",
        "AKIA",
        "\n",
        "😀",
        "\ufeff",
    ]
    fragments += ["0123456789", "abcdef", "ZYXW9876", "é", "token=", "a.b-c"]
    hex_tokens_text = " ".join(f"é{n:016x}" for n in range(1500))
    return [
        None,
        "",
        hex_tokens_text,
        *("".join(rng.choices(fragments, k=80)) for _ in range(300)),
    ]


def test_pattern_spans_match_reference_regex(spark):
    texts = [
        *make_fuzz_texts(),
        f"{generate_text(0, 100_000, 'eau')} password = 'correct.horse'",
    ]
    for text, spans in zip(texts, find_secrets_with_spark(spark, texts), strict=True):
        assert [
            span for span in spans if span[0] != "random"
        ] == find_secrets_with_regex(text)


def test_redaction_replaces_exactly_the_detected_spans(spark):
    texts = make_fuzz_texts()
    redacted = index_by_key(secret_scan.redact(documents(spark, texts), "█"), "doc_id")
    for doc_id, spans in enumerate(find_secrets_with_spark(spark, texts)):
        secret_offsets = {
            offset for _, start, end in spans for offset in range(start, end)
        }
        masked = "".join(
            "█" if i in secret_offsets else char
            for i, char in enumerate(texts[doc_id] or "")
        )
        assert redacted[doc_id].text == (texts[doc_id] and re.sub("█+", "█", masked))


def test_random_token_recall_increases_with_length(spark):
    rng = random.Random(1)
    cases = [
        (BASE62, 20),
        (BASE62, 40),
        (BASE62 + "-_", 43),
        (string.ascii_uppercase + "234567", 52),
    ]
    texts = [
        f"see {''.join(rng.choices(alphabet, k=length))}."
        for alphabet, length in cases
        for _ in range(200)
    ]
    detected = [
        ("random", 4, len(text) - 1) in spans
        for text, spans in zip(texts, find_secrets_with_spark(spark, texts))
    ]
    short_recall, *long_recalls = np.reshape(detected, (len(cases), -1)).mean(axis=1)
    assert 0.75 < short_recall < 0.95 < min(long_recalls)


def test_structured_and_already_matched_tokens_are_not_flagged_as_random(spark):
    texts = [
        "AbstractSingletonProxyFactoryBean Donaudampfschifffahrtsgesellschaft",
        "usr/local/lib/python3/site-packages MAXIMUM_NUMBER_OF_RETRIES_2024",
        "abcdefghijklmnopqrstuvwxyz0123456789 ---------------------------",
        "INTERNATIONALISATIONS aB3aB3aB3aB3aB3aB3aB3aB3aB3aB3",
        "token=u7Kq2LxP9vTz4RmW8cYb3NdF6hJs1GaE",
    ]
    assert [
        span[0] for spans in find_secrets_with_spark(spark, texts) for span in spans
    ] == ["assign"]


def test_randomness_statistics_match_reference_formulas(spark):
    token = "9885103314b39ed955fd8ac9efa7"
    [stats] = values(spark.range(1), randomness.run_randomness_tests(F.lit(token)))
    n = len(token)
    centred = np.array([int(char, 16) - 7.5 for char in token])
    chi_square = sum(count**2 for count in Counter(token).values()) * 16 / n - n
    sign_changes = (np.diff(np.sign(centred)) != 0).sum()
    assert stats.encoding == "hex"
    assert stats.symbols == pytest.approx((chi_square - 15) ** 2 / (30 * (1 - 1 / n)))
    assert stats.runs == pytest.approx(
        (sign_changes - (n - 1) / 2) ** 2 / ((n - 1) / 4)
    )
    assert stats.serial == pytest.approx(
        (centred[1:] @ centred[:-1] / 21.25) ** 2 / (n - 1)
    )


def test_benjamini_hochberg_uses_step_up_rule_and_weights_by_token_length(spark):
    families = [
        [(0.02, 10), (0.03, 10), (0.9, 10)],
        [(0.02, 10), (0.04, 10), (0.9, 10)],
        [(0.03, 80), (0.03, 10), (0.9, 10)],
        [],
    ]
    df = table(
        spark,
        "c array<struct<p_text double, length int>>",
        [(family,) for family in families],
    )
    discoveries = values(df, randomness.weighted_benjamini_hochberg(F.col("c"), 0.05))
    assert discoveries == [families[0][:2], [], families[2][:1], []]


def test_empty_input_returns_no_rows(spark):
    assert secret_scan.scan(documents(spark, [])).collect() == []


def test_scans_sample_documents_without_python_udfs_or_shuffle(spark):
    result_df = queries.secret_spans(spark, sample_dir("sf0.1"))
    rows_by_id = index_by_key(result_df, "doc_id")
    for doc in read_table(spark, sample_dir("sf0.1"), "documents").collect():
        spans = find_secrets_with_regex(doc.text)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert rows_by_id[doc.doc_id] == (doc.doc_id, *counts, digest, serialized_spans)
    assert not re.search("Python|Exchange", physical_plan(result_df))
