"""Tests for table storage under reruns and interrupted writes."""

import random

import pytest

from starsift.concurrency import run_concurrently
from starsift.operators.changes import ReviewTable
from starsift.plans import ingest, ingest_sql
from starsift.sources import filesystem
from starsift.sources.keyed_table import KeyedTable
from starsift.sources.scratch import materialize, temporary_tables
from starsift.sources.small_tables import create_small_df
from starsift.sources.store import Store
from tests import awkward
from tests.support import (
    assert_matches_sql,
    create_input_df,
    get_physical_plan,
    collect_sorted_rows,
    settings,
    stopped_before_publishing,
)


def test_interrupted_write_preserves_previous_version(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read("numbers")
    store.write("numbers", spark.range(1))
    with stopped_before_publishing("numbers"):
        store.write("numbers", spark.range(2))
    assert store.read("numbers").count() == 1
    store.write("numbers", spark.range(3))
    assert store.read("numbers").count() == 3


def test_latest_version_avoids_listing_all_versions(store, monkeypatch):
    for version in range(346):
        with store.publish("batches", version):
            pass
    assert list(store.versions("batches")) == list(range(346))

    listed_names = []
    list_names = filesystem.list_names

    def list_names_spy(*args):
        listed_names.extend(names := list_names(*args))
        return names

    monkeypatch.setattr(filesystem, "list_names", list_names_spy)
    assert store.latest_version("batches") == 345 and len(listed_names) < 40


def test_temporary_tables_cleans_up_only_its_own_scope(spark, store):
    outer_df = materialize(spark.range(1))
    with temporary_tables(spark):
        (temp_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        result = store.write("numbers", temp_df)
    assert not any(filesystem.exists(spark, path) for path in temp_df.inputFiles())
    assert (outer_df.count(), result.count()) == (1, 2)


@pytest.mark.parametrize("buckets", [None, 3])
def test_keyed_table_upserts_deletes_and_lookups_match_dict(spark, store, buckets):
    table = KeyedTable(
        store, "stock", ["item"], "units = 0", max_change_sets=3, buckets=buckets
    )
    rng, expected = random.Random(0), {}
    for version in range(8):
        changes = {item: rng.randrange(3) for item in rng.sample(range(10), 4)}
        table.upsert(
            create_small_df(spark, changes.items(), "item int, units int"), version
        )
        table.upsert(create_small_df(spark, [(0, 99)], "item int, units int"), version)
        expected = {
            item: units for item, units in (expected | changes).items() if units
        }
        assert collect_sorted_rows(table.read()) == sorted(expected.items())
    matches = table.lookup(create_small_df(spark, zip([1, 1, 2, 3, 77]), "item int"))
    assert collect_sorted_rows(matches) == sorted(
        pair for pair in expected.items() if pair[0] in (1, 2, 3)
    )


def test_bucketed_table_supports_empty_initial_upsert(spark, store):
    table = KeyedTable(store, "numbers", ["id"], buckets=5)
    table.upsert(spark.range(0))
    table.upsert(spark.range(2))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]


def test_bucketed_table_read_shuffles_only_change_sets(spark, tmp_path):
    store = Store(spark, str(tmp_path / "Tom's results"))
    KeyedTable(store, "numbers", ["id"], buckets=5).upsert(spark.range(100))
    reopened = KeyedTable(store, "numbers", ["id"])
    reopened.upsert(spark.range(50, 150))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(reopened.read())
        rows = collect_sorted_rows(reopened.read())
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert sorted(rows) == list(zip(range(150)))
    assert not spark.catalog.listTables()


@pytest.mark.parametrize("buckets", [None, 3])
def test_merge_is_order_independent_atomic_and_idempotent(
    spark, awkward_tables, store, buckets
):
    tables = awkward.build_tables()
    reviews = ReviewTable(store, buckets=buckets)
    events = random.Random(0).sample(tables["review_feed"], len(tables["review_feed"]))
    batches = [create_input_df(spark, "review_feed", events[i::3]) for i in range(3)]
    reviews.create(create_input_df(spark, "product_reviews", tables["product_reviews"]))
    reviews.merge(batches[0])

    before = collect_sorted_rows(reviews.read())
    with stopped_before_publishing("reviews"):
        reviews.merge(batches[1])
    assert collect_sorted_rows(reviews.read()) == before

    for batch in reversed(batches):
        reviews.merge(batch)
    assert_matches_sql(reviews.read(), ingest_sql.MERGED_REVIEWS, awkward_tables)
    rerun = ingest.merge_review_changes(spark, awkward_tables, store.root)
    assert_matches_sql(rerun, ingest_sql.MERGED_REVIEWS, awkward_tables)
