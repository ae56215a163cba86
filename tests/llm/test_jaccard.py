"""Tests for the Jaccard join and connected components against brute-force references."""

import random
import re
from fractions import Fraction
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pytest

from starsift.llm import jaccard, jaccard_tiles, jobs
from starsift.llm.components import connected_components
from starsift.llm.jaccard import JaccardJoin
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    random_sentences,
    read_column_by_id,
    split_words,
)
from tests.support import collect_sorted_rows, settings


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force(texts: dict, threshold_pct: int = 80, width: int = 5) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingles[doc_id] = {tuple(words[start : start + width]) for start in starts}
    edges = []
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            edges.append((a, b))
    components = reference_components(shingles, edges)
    return sorted(
        (i, len(shingles[i]), components[i], sum(i in edge for edge in edges))
        for i in shingles
    )


def collect_results(df) -> list[tuple]:
    return sorted(
        collect_sorted_rows(
            df.select("doc_id", "n_shingles", "component_id", "n_links")
        )
    )


def make_near_duplicate_chains() -> dict:
    """Generate chains of texts a few words apart, so that many pairs lie near any threshold."""
    rng = random.Random(1)
    footer = random_words(0, 25)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE"]
    for cluster_id, num_words in enumerate([3, 8, 20, 60, 60, 150, 400], start=1):
        members = [random_words(cluster_id, num_words) + footer * (cluster_id % 2)]
        for i in range(30):
            words = list(rng.choice(members))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randint(0, 2)] = [f"new{i}"] * rng.randint(0, 2)
            members.append(words)
        texts += map(" ".join, members)
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(block_sets=3, block_shingles=500),
        JaccardJoin(threshold=0.5, width=2, orders=7),
        JaccardJoin(threshold=1.0, orders=1),
    ],
)
def test_join_matches_brute_force(spark, join):
    texts = make_near_duplicate_chains()
    expected = brute_force(texts, round(100 * join.threshold), join.width)
    assert collect_results(join.components(documents(spark, texts.items()))) == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_connected_pairs_preserves_deduplication_result(spark, threshold):
    texts = make_near_duplicate_chains()
    deduplicated = JaccardJoin(threshold, block_sets=3).deduplicate(
        documents(spark, texts.items())
    )
    expected_ids = {
        component for _, _, component, _ in brute_force(texts, round(100 * threshold))
    }
    assert sorted(row.doc_id for row in deduplicated.collect()) == sorted(expected_ids)


def test_job_matches_brute_force(spark, medium_tables):
    expected = brute_force(read_column_by_id(medium_tables, "documents", "text"))
    assert (
        collect_results(jobs.near_duplicate_components(spark, medium_tables))
        == expected
    )


def test_threshold_is_inclusive_for_short_and_long_texts(spark):
    short = [f"s{i}" for i in range(9)]
    long = [f"l{i}" for i in range(100_004)]
    texts = [short, short[:-1], long, long[:80_004], long[20_001:]]
    actual = JaccardJoin().components(documents(spark, enumerate(map(" ".join, texts))))
    assert [row[2:] for row in collect_results(actual)] == [
        (0, 1),
        (0, 1),
        (2, 1),
        (2, 1),
        (4, 0),
    ]


def test_candidate_must_pass_prefix_filter_for_every_ordering():
    def make_block(prefixes):
        metadata = [np.array([value]) for value in (1, 1, 2, 1)]
        return jaccard_tiles.ShingleBlock(
            *metadata, np.array([0, 2]), np.array([7, 8]), np.array(prefixes)
        )

    left = make_block([0b11, 0b00])
    right = make_block([0b01, 0b10])
    assert jaccard_tiles.find_candidate_pairs(
        left, right, Fraction(4, 5), orders=1
    ).all()
    assert not jaccard_tiles.find_candidate_pairs(
        left, right, Fraction(4, 5), orders=2
    ).any()


def test_counts_all_links_in_large_near_duplicate_cluster(spark):
    text = random_sentences(1, 12)
    rows = [(i, f"{text} ending{i}") for i in range(3000)] + [
        (-i, text) for i in range(1, 500)
    ]
    actual = JaccardJoin().components(documents(spark, rows))
    assert collect_sorted_rows(actual.groupBy("component_id", "n_links").count()) == [
        (-499, 3498, 3499)
    ]


def make_cluster_with_quoted_suffixes(size: int) -> list[str]:
    """Generate near-duplicates with unique suffixes, then two short linked texts quoting each."""
    body = random_words(0, 200)
    suffixes = [random_words(i, 12) for i in range(1, size + 1)]
    quotes = [[*suffix, last_word] for suffix in suffixes for last_word in ("x", "y")]
    return [
        " ".join(words) for words in [body + suffix for suffix in suffixes] + quotes
    ]


@pytest.fixture
def compared_bytes(spark, monkeypatch):
    """Return an accumulator that counts the input bytes of the set comparison tasks."""
    total_bytes = spark.sparkContext.accumulator(0)
    original_link = jaccard_tiles.link

    def count_bytes(batches):
        for batch in batches:
            total_bytes.add(batch.nbytes)
            yield batch

    tiles_spy = SimpleNamespace(**vars(jaccard_tiles))
    tiles_spy.link = lambda batches, **kwargs: original_link(
        count_bytes(batches), **kwargs
    )
    monkeypatch.setattr(jaccard, "tiles", tiles_spy)
    return total_bytes


@pytest.mark.parametrize("block_sets", [64, 1024])
def test_deduplication_does_not_replicate_cluster_per_neighbour(
    spark, compared_bytes, block_sets
):
    texts = make_cluster_with_quoted_suffixes(200)
    deduplicated = JaccardJoin(block_sets=block_sets).deduplicate(
        documents(spark, enumerate(texts))
    )
    assert sorted(row.doc_id for row in deduplicated.collect()) == [
        0,
        *range(200, 600, 2),
    ]
    assert 0 < compared_bytes.value < 30 * sum(map(len, texts))


def test_link_counting_does_not_replicate_cluster_per_neighbour(spark, compared_bytes):
    texts = make_cluster_with_quoted_suffixes(200)
    # A small Arrow batch size splits many tiles across batch boundaries.
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_results(
            JaccardJoin().components(documents(spark, enumerate(texts)))
        )
    assert [row[2:] for row in actual] == [(0, 199)] * 200 + [
        (i & ~1, 1) for i in range(200, 600)
    ]
    assert 0 < compared_bytes.value < 30 * sum(map(len, texts))


def test_large_shingle_sets_are_read_in_small_batches(spark, monkeypatch):
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []

    def spy_settle(df, original_settle=jaccard.settle):
        if "prefixes" in df.columns or "root" in df.columns:
            batch_sizes.append(int(df.sparkSession.conf.get(config_key)))
        return original_settle(df)

    monkeypatch.setattr(jaccard, "settle", spy_settle)
    text = " ".join(f"w{i}" for i in range(20_003))
    actual = JaccardJoin().components(
        documents(spark, [(i, f"{text} {i}") for i in range(3)])
    )
    assert collect_results(actual) == [(i, 20_000, 0, 2) for i in range(3)]
    assert max(batch_sizes) * 20_000 * 9 <= 16 << 20
    assert spark.conf.get(config_key, None) is None


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = random_sentences(1, 20)
    other = random_sentences(2, 20)
    rows = [("a", 5, text), ("a", 5, text), ("b", 9, text + " more"), ("c", 7, other)]
    rows += [("d", None, text), ("e", 1, None), ("f", 2, None)]
    docs = documents(spark, rows, "component_id string, doc_id long, text string")
    assert sorted(collect_sorted_rows(JaccardJoin().deduplicate(docs))) == [
        rows[0],
        *rows[3:],
    ]


def test_empty_input_has_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0


@pytest.mark.parametrize("edges_per_task", [60, 1_000_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_task):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    edges = [(i, i + 1) for i in range(200)] + list(zip(shuffled, shuffled[1:]))
    edges += [(2100, i) for i in range(2000, 2100)]
    edges += [tuple(rng.sample(range(3000, 3200), 2)) for _ in range(100)]
    actual = connected_components(
        documents(spark, edges, "a long, b long"), edges_per_task
    )
    nodes = {node for edge in edges for node in edge}
    assert sorted(collect_sorted_rows(actual)) == sorted(
        reference_components(nodes, edges).items()
    )
