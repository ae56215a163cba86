"""Tests for physical plans and for jobs running on tables too large to broadcast."""

import re
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from starsift.operators import lookup, splitting
from starsift.operators.quantiles import describe
from starsift.operators.tfidf import TfidfVocabulary
from starsift.plans.catalog import JOBS
from starsift.plans.inputs import load_distinct_events
from starsift.sources import small_tables, tables
from starsift.sources.scratch import materialize, shared_folder
from starsift.sources.small_tables import SizeLimit, collect_if_small, create_small_df
from tests.statements import STATEMENTS
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    settings,
)


def disable_broadcasts(monkeypatch):
    zero_limit = SizeLimit(rows=0, bytes=0)
    monkeypatch.setattr(small_tables, "COLLECT_LIMIT", zero_limit)
    monkeypatch.setattr(small_tables, "BROADCAST_LIMIT", zero_limit)
    monkeypatch.setattr(small_tables, "FILTER_LIMIT", zero_limit)
    monkeypatch.setattr(lookup, "INLINE_LIMIT", zero_limit)


@pytest.fixture
def large_input(spark, monkeypatch):
    """Plan queries as if inputs spanned every core and exceeded the auto-broadcast threshold."""
    monkeypatch.setattr(tables, "_LARGEST_PIECE_BYTES", 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize(
    "job",
    [
        "load_review_files",
        "prepare_reviews",
        "hybrid_sentiment",
        "large_phrase_rules",
        "large_lexicon_features",
        "tfidf_weights",
        "padded_sequences",
        "vocabulary_coverage",
        "encode_labels",
        "rating_summary",
        "label_collocations",
        "stream_score_reviews",
        "error_examples",
    ],
)
def test_results_match_sql_without_broadcasts(
    spark, awkward_tables, large_input, monkeypatch, job
):
    disable_broadcasts(monkeypatch)
    assert_matches_sql(
        JOBS[job](spark, awkward_tables), STATEMENTS[job], awkward_tables
    )


def test_splits_and_vectors_are_unchanged_without_broadcasts(
    spark, awkward_tables, monkeypatch
):
    reviews = tables.read_table(spark, awkward_tables, "product_reviews")

    def compute_results():
        vectors = TfidfVocabulary.fit(reviews).with_vectors(reviews, "review_id")
        matrix = [
            row.features.toArray() for row in vectors.orderBy("review_id").collect()
        ]
        return (
            collect_sorted_rows(JOBS["split_custom_shares"](spark, awkward_tables)),
            matrix,
        )

    split, matrix = compute_results()
    disable_broadcasts(monkeypatch)
    shuffled_split, shuffled_matrix = compute_results()
    assert shuffled_split == split
    np.testing.assert_allclose(shuffled_matrix, matrix)


def test_quartiles_are_exact_with_range_partitioning(spark, monkeypatch):
    disable_broadcasts(monkeypatch)
    values = np.append(np.random.default_rng(0).normal(size=2001), [0.25] * 1000)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        summary = describe(
            create_small_df(spark, zip(values), "x double"), F.col("x")
        ).first()
    quantiles = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
    assert summary == pytest.approx(
        (len(values), values.mean(), values.std(ddof=1), *quantiles)
    )


def test_collect_if_small_enforces_row_and_byte_limits(spark):
    df = create_small_df(spark, zip(["x" * 1000] * 3), "text string")
    assert len(collect_if_small(df, SizeLimit(rows=3, bytes=4000))) == 3
    assert collect_if_small(df, SizeLimit(rows=2, bytes=4000)) is None
    assert collect_if_small(df, SizeLimit(rows=3, bytes=2000)) is None


@pytest.mark.parametrize("rows, is_broadcast", [(5, True), (50, True), (51, False)])
def test_broadcast_respects_size_limit(
    spark, large_input, monkeypatch, rows, is_broadcast
):
    monkeypatch.setattr(small_tables, "COLLECT_LIMIT", SizeLimit(rows=5, bytes=1000))
    monkeypatch.setattr(small_tables, "BROADCAST_LIMIT", SizeLimit(rows=50, bytes=1000))
    joined = spark.range(100).join(
        small_tables.broadcast_if_small(spark.range(rows)), "id"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert joined.count() == rows


@pytest.mark.parametrize(
    "step", [small_tables.compute_once, small_tables.broadcast_if_small]
)
def test_large_aggregate_is_computed_once(spark, monkeypatch, step):
    disable_broadcasts(monkeypatch)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    result = step(spark.range(1000).mapInArrow(count_rows, "id long"))
    assert result.count() == result.count() == rows_read.value == 1000


def test_change_kind_filter_is_pushed_down(spark, small_tables):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(
            load_distinct_events(spark, small_tables, F.col("change_kind") == "new")
        )
    assert re.search(r"PushedFilters: .*EqualTo\(change_kind,new\)", plan)


def test_range_partitioning_large_groups_preserves_splits(
    spark, small_tables, monkeypatch
):
    expected = collect_sorted_rows(JOBS["split_each_product"](spark, small_tables))
    monkeypatch.setattr(splitting, "LARGE_GROUP_ROWS", 5)
    assert (
        collect_sorted_rows(JOBS["split_each_product"](spark, small_tables)) == expected
    )


def test_single_row_group_is_repartitioned_across_cores(
    spark, awkward_tables, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALLEST_PIECE_BYTES", 0)
    reviews = tables.read_texts(spark, awkward_tables, "product_reviews")
    assert reviews.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


@pytest.mark.parametrize("job", ["error_examples", "label_examples"])
def test_example_text_lookup_pushes_down_id_filter(spark, small_tables, job):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS[job](spark, small_tables))
    assert re.search(r"PushedFilters: .*EqualTo\(audit_id", plan)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "job",
    [
        "clean_review_text",
        "tokenize_reviews",
        "preprocess_review_text",
        "lexicon_features",
        "rule_sentiment",
        "hybrid_sentiment",
        "padded_sequences",
        "large_lexicon_features",
    ],
)
def test_text_jobs_scan_once_without_shuffles_or_python_udfs(
    spark, small_tables, large_input, job
):
    plan = get_physical_plan(JOBS[job](spark, small_tables))
    assert not re.search("Exchange|Python|Arrow", plan)
    assert re.findall("ReadSchema: (.*)", plan) == [
        "struct<review_id:bigint,review_text:string>"
    ]


@pytest.mark.parametrize(
    "job",
    [
        "ngram_counts",
        "approx_frequent_terms",
        "product_complaint_terms",
        "error_prone_terms",
        "suggest_rule_phrases",
    ],
)
def test_filters_do_not_repeat_tokenization(spark, small_tables, large_input, job):
    plan = get_physical_plan(JOBS[job](spark, small_tables))
    assert not re.search("Filter .*regexp_extract_all", plan)


@pytest.mark.parametrize(
    "job", ["label_term_frequencies", "label_examples", "product_complaint_terms"]
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, small_tables, large_input, monkeypatch, job
):
    disable_broadcasts(monkeypatch)
    # Materializing an aggregate would truncate its lineage and hide the plan under test.
    monkeypatch.setattr("starsift.sources.small_tables.materialize", lambda df: df)
    assert re.search(
        "WindowGroupLimit .*Partial", get_physical_plan(JOBS[job](spark, small_tables))
    )


@pytest.mark.parametrize(
    "job",
    [
        "confusion_matrix",
        "hybrid_threshold_sweep",
        "ensemble_weight_sweep",
        "large_phrase_rules",
        "label_collocations",
        "label_top_tfidf_terms",
        "split_each_product",
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(
    spark, small_tables, large_input, job
):
    assert not re.search(
        "Cartesian|NestedLoop", get_physical_plan(JOBS[job](spark, small_tables))
    )
