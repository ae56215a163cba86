"""Tests for sampling and splitting, with expected sizes computed in plain Python."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starsift.functions.expressions import deterministic_random
from starsift.labels import SENTIMENTS, SPLITS
from starsift.operators import splitting
from starsift.operators.sampling import sample_exact
from starsift.operators.splitting import SplitRatios, split_groups, split_rows
from starsift.plans import analysis, splits
from starsift.sources.small_tables import broadcast_if_small, create_small_df
from starsift.sources.tables import read_table
from tests.support import make_review_row, collect_sorted_rows, write_tables


def random_split_sizes(n):
    train = round(0.6 * n)
    val = round((n - train) / 2)
    return train, val, n - train - val


def get_split_plan(n, k):
    """Return the split method and train/val/test sizes for ``n`` rows with ``k`` labels."""
    held_out = max(math.ceil(Fraction(n, 5)), k)
    if n < 4 * k:
        return "random", *random_split_sizes(n)
    if held_out < 2 * k:
        return "two_way", n - held_out, 0, held_out
    test = math.ceil(held_out / 4)
    return "three_way", n - held_out, held_out - test, test


def count_rows_per_split(rows):
    return tuple((rows.split == split).sum() for split in SPLITS)


def assert_stratified(rows):
    held_out = rows[rows.split != "train"]
    for population, subset in (
        (rows, held_out),
        (held_out, rows[rows.split == "test"]),
    ):
        for label, count in Counter(population.sentiment).items():
            assert (
                abs(
                    (subset.sentiment == label).sum()
                    - len(subset) * count / len(population)
                )
                < 1
            )


@pytest.fixture(scope="module")
def products(spark):
    """Return reviews for small products of varying sizes, skewed towards a null product ID."""
    rng = random.Random(3)
    groups = [
        (None, 9000, 3),
        *((100 * k + n, n, k) for k in (1, 2, 3) for n in range(1, 45)),
    ]
    rows = [
        (product_id, label)
        for product_id, n, k in groups
        for label in rng.choices(SENTIMENTS[:k], [6, 1, 3][:k], k=n)
    ]
    indexed_rows = [(i, *row) for i, row in enumerate(rows)]
    return create_small_df(
        spark, indexed_rows, "review_id bigint, product_id bigint, sentiment string"
    )


def test_split_plan_is_chosen_per_product(products):
    result = split_groups(products, "product_id").toPandas()
    assert sorted(result.review_id) == list(range(products.count()))
    assert set(result.method) == {"random", "two_way", "three_way"}
    for _, rows in result.groupby("product_id", dropna=False):
        expected = get_split_plan(len(rows), rows.sentiment.nunique())
        reported = rows[["method", "train_rows", "val_rows", "test_rows"]]
        assert set(reported.itertuples(index=False)) == {expected}
        assert count_rows_per_split(rows) == expected[1:]
        if expected[0] != "random":
            assert_stratified(rows)


@pytest.mark.parametrize("product_id", [None, 101, 307, 320])
def test_product_split_is_independent_of_other_products_and_row_order(
    products, product_id
):
    product_filter = F.col("product_id").eqNullSafe(product_id)
    grouped = split_groups(products, "product_id").where(product_filter)
    isolated = split_rows(
        products.where(product_filter).orderBy(F.desc("review_id")).repartition(3)
    )
    assert collect_sorted_rows(isolated) == collect_sorted_rows(
        grouped.select(*isolated.columns)
    )


@pytest.mark.parametrize(
    "held_out, test", [(0, 0), (1, 0), (1, 1), (0.5, 1), (0.3, 0.5)]
)
def test_supports_empty_splits_and_null_labels(spark, held_out, test):
    columns = ("id as review_id", "1 as product_id", "nullif(id % 3, 0) as sentiment")
    reviews = spark.range(500).selectExpr(*columns)
    ratios = SplitRatios(held_out, test, False)
    grouped = split_groups(reviews, "product_id", shares=ratios).select(
        *reviews.columns, "split"
    )
    assert collect_sorted_rows(
        split_rows(reviews, shares=ratios)
    ) == collect_sorted_rows(grouped)


def test_split_broadcast_size_is_independent_of_table_size(spark, monkeypatch):
    broadcast_row_counts = []

    def broadcast_spy(df):
        broadcast_df = broadcast_if_small(df)
        broadcast_row_counts.append(broadcast_df.count())
        return broadcast_df

    monkeypatch.setattr(splitting, "broadcast_if_small", broadcast_spy)
    split = split_rows(
        spark.range(300_000).selectExpr("id as review_id", "id % 3 as sentiment")
    )
    assert broadcast_row_counts == [6, 3]
    assert split.where("split = 'train'").count() == 240_000


def test_small_product_splits_are_independent_of_table_size(spark):
    def collect_first_product_splits(num_rows):
        columns = ("id as review_id", "id div 10 as product_id", "id % 3 as sentiment")
        reviews = spark.range(num_rows).selectExpr(*columns)
        return collect_sorted_rows(
            split_groups(reviews, "product_id").where("product_id < 100")
        )

    assert collect_first_product_splits(1000) == collect_first_product_splits(50_000)


def test_split_depends_on_seed_not_id_order(products):
    first, second = (
        split_rows(products, None, seed=seed).toPandas() for seed in (1, 2)
    )
    assert count_rows_per_split(first) == random_split_sizes(len(first))
    assert (
        (first.split == "train")
        .groupby(first.review_id // 1000)
        .mean()
        .between(0.5, 0.7)
        .all()
    )
    joined = first.merge(second, on="review_id")
    assert (joined.split_x == joined.split_y).mean() == pytest.approx(0.44, abs=0.03)


@pytest.mark.parametrize("tables", ["small_tables", "awkward_tables", "empty_tables"])
def test_split_jobs_assign_all_rows(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    n = read_table(spark, data_dir, "product_reviews").count()
    assert count_rows_per_split(
        splits.random_split(spark, data_dir).toPandas()
    ) == random_split_sizes(n)
    assert (
        splits.split_each_product(spark, data_dir).toPandas().review_id.nunique() == n
    )

    custom_split = splits.split_custom_shares(spark, data_dir).toPandas()
    held_out = math.ceil(Fraction(2 * n, 3))
    assert count_rows_per_split(custom_split) == (
        n - held_out,
        held_out // 2,
        math.ceil(held_out / 2),
    )
    assert_stratified(custom_split)

    prepared = splits.split_train_val_test(spark, data_dir).toPandas()
    assert (
        count_rows_per_split(prepared)
        == get_split_plan(len(prepared), prepared.sentiment.nunique())[1:]
    )
    assert_stratified(prepared)


def test_each_split_partition_is_readable_even_if_empty(spark, tmp_path, store):
    rows = [make_review_row(i, rating="135"[i % 3]) for i in range(15)]
    splits.split_train_val_test(
        spark, write_tables(tmp_path, product_reviews=rows), store.root
    )
    partitions = [
        spark.read.parquet(f"{store.current('splits')}/split={name}") for name in SPLITS
    ]
    assert [df.count() for df in partitions] == [12, 0, 3]
    assert partitions[1].schema == partitions[0].schema
    assert dict(collect_sorted_rows(store.read("split_sizes"))) == {
        "train": 12,
        "val": 0,
        "test": 3,
    }


def test_out_of_range_split_ratio_raises():
    with pytest.raises(ValueError, match="between 0 and 1"):
        SplitRatios(held_out=1.5)


@pytest.mark.parametrize("size", [0, 1, 777, 11_969, 11_970, 50_000])
def test_sample_selects_rows_with_smallest_random_keys(products, size):
    expected = products.orderBy(deterministic_random("review_id", 5, "sample")).limit(
        size
    )
    assert collect_sorted_rows(
        sample_exact(products.repartition(5), size, seed=5)
    ) == collect_sorted_rows(expected)


def test_sample_preserves_row_values_and_group_proportions(spark, medium_tables):
    sample = splits.sample_reviews(spark, medium_tables, sample_size=3000)
    reviews = read_table(spark, medium_tables, "product_reviews").select(
        *sample.columns
    )
    assert sample.distinct().count() == 3000
    assert sample.exceptAll(reviews).isEmpty()
    five_star_rate = F.avg(F.col("review_rating").eqNullSafe("5").cast("int"))
    assert (
        abs(
            sample.agg(five_star_rate).first()[0]
            - reviews.agg(five_star_rate).first()[0]
        )
        < 0.03
    )


def test_label_examples_are_distinct_reviews_with_matching_label(spark, awkward_tables):
    audited = (
        read_table(spark, awkward_tables, "audited_reviews")
        .toPandas()
        .set_index("audit_id")
    )
    examples = analysis.label_examples(spark, awkward_tables).toPandas()
    assert examples.audit_id.is_unique
    for label, count in audited.pred_label.value_counts().items():
        label_examples = examples[examples.pred_label == label]
        source_rows = audited.loc[label_examples.audit_id]
        assert sorted(label_examples.pick) == [1, 2, 3]
        assert set(zip(source_rows.pred_label, label_examples.label_reviews)) == {
            (label, count)
        }
        assert list(label_examples.preview) == [
            (text or "")[:100] + "..." for text in source_rows.review_text
        ]
