"""Tests for quality signals (against a Python reference) and the risk guarantee (by simulation)."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from starsift.llm import jobs
from starsift.llm.binomial import clopper_pearson_upper_bound
from starsift.llm.quality import QualityFilter, RiskControl, measure
from starsift.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_words,
    random_sentences,
    read_column_by_id,
    split_words,
)
from tests.support import collect_sorted_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
DOCS_SCHEMA = "doc_id long, text string, lang string, kept string"
LABELS_SCHEMA = "doc_id long, quality int"


def base_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_signals_match_reference_on_edge_cases(spark):
    repeated_words = random_words(1, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\na\n a\n\n \n \na\r\n<#>",
        "a a a a",
        "a b",
        "c a b c",
        random_sentences(1, 30000),
    ]
    texts += [
        " ".join(repeated_words * 2 + random_words(2, n_extra)) for n_extra in (49, 50)
    ]
    rows_by_id = collect_by_id(
        measure(documents(spark, enumerate(texts))).select("doc_id", *BASE_COLUMNS)
    )
    assert [rows_by_id[i][1:] for i in range(len(texts))] == list(
        map(base_signals, texts)
    )


def test_job_computes_signals_for_every_document(spark, medium_tables):
    rows_by_id = collect_by_id(jobs.judge_quality(spark, medium_tables))
    texts = read_column_by_id(medium_tables, "documents", "text")
    expected = {i: base_signals(text) for i, text in texts.items()}
    assert {i: row[1:7] for i, row in rows_by_id.items()} == expected
    assert all(
        row.kept == (not row.base_failed and not row.broken_rules)
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 59), (1, 10), (7, 300), (400, 1000)]
)
def test_clopper_pearson_bound_is_exact(failures, trials):
    p = clopper_pearson_upper_bound(failures, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(failures + 1)
    )
    assert tail == pytest.approx(0.05)


def test_controls_familywise_error_rate_across_strata():
    control = RiskControl(risk=0.1, confidence=0.8, levels=10)
    n_strata = 4
    n_runs = 150
    # Each level rejects another 2.1% of good documents, and enough bad ones that the strictest
    # level within the risk limit is selected.
    level_probs = [0.021] * 10 + [0.79]
    rng = np.random.default_rng(0)

    def sample_certified_level() -> int:
        counts = {
            "first_level": range(1, 12),
            "good": rng.multinomial(400, level_probs),
            "bad": 500,
        }
        return control.certify(pd.DataFrame({"stratum": "s", **counts}), n_strata).iloc[
            0, 1
        ]

    max_levels = [
        max(sample_certified_level() for _ in range(n_strata)) for _ in range(n_runs)
    ]
    assert (
        np.mean(0.021 * np.array(max_levels) > control.risk) <= 1 - control.confidence
    )
    assert min(max_levels) >= 3


def test_only_strata_with_enough_labels_get_thresholds(spark):
    langs = ["en"] * 200 + [None] * 200 + ["few"] * 20 + ["unlabelled"] * 10
    texts = [
        random_sentences(i, 8).replace(" ", " | " if i % 10 == 0 else " ")
        for i in range(len(langs))
    ]
    rows = [(i, text, lang, "own") for i, (text, lang) in enumerate(zip(texts, langs))]
    docs = documents(spark, [*rows, rows[1], (None, None, None, None)], DOCS_SCHEMA)
    labels = [(i, int(i % 10 > 0)) for i in range(420)] + [
        (None, 1),
        (425, None),
        (1, 0),
    ]
    quality_filter = QualityFilter.calibrate(
        measure(docs), documents(spark, labels, LABELS_SCHEMA)
    )
    certificates = quality_filter.certificates.select(
        "stratum", "good", "good_rejected", "bad_rejected"
    )
    assert set(collect_sorted_rows(certificates)) == {
        ("en", 180, 0, 20),
        (None, 180, 0, 20),
        ("few", 18, 0, 0),
    }
    expected = [row for row in [*rows, rows[1]] if row[0] % 10 or row[0] >= 400]
    assert sorted(collect_sorted_rows(quality_filter.apply(docs))) == sorted(expected)


def test_thresholds_generalize_to_held_out_labels(spark, large_tables):
    signals = measure(
        read_table(spark, large_tables, "documents"), keep=["doc_id", "lang"]
    )
    labels = read_table(spark, large_tables, "labels")
    quality_filter = QualityFilter.calibrate(signals, labels.where("doc_id % 3 > 0"))
    decisions = quality_filter.judge(signals).where("NOT base_failed")
    held_out = decisions.join(labels.where("doc_id % 3 = 0"), "doc_id")
    pass_rates = dict(
        collect_sorted_rows(
            held_out.selectExpr("quality", "int(kept) AS k").groupBy("quality").avg("k")
        )
    )
    assert pass_rates[1] >= 0.98 and pass_rates[0] <= 0.1


def test_handles_empty_input(spark):
    docs = documents(spark, [], DOCS_SCHEMA)
    filtered = QualityFilter.calibrate(
        measure(docs), documents(spark, [], LABELS_SCHEMA)
    ).apply(docs)
    assert filtered.columns == docs.columns and filtered.count() == 0
