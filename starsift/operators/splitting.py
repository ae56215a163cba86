"""Stratified train, validation and test splits with exact sizes.

Rows are ordered by a random sort key, and each stratum is split at two boundaries. To find a row's
position without sorting a whole stratum in one task, rows are counted per *cell*: one sort key
bucket within one label. Rows are then ranked only within their *pool*, the window partition made up
of their cell or, when not stratifying, all cells in that bucket. The cell counts determine the
split boundaries within each pool.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.functions.expressions import deterministic_random
from starsift.labels import TEST, TRAIN, VAL
from starsift.operators.ranking import with_running_total
from starsift.operators.sampling import DEFAULT_SEED, random_bucket
from starsift.sources.small_tables import broadcast_if_small, compute_once

RANDOM = "random"
TWO_WAY = "two_way"
THREE_WAY = "three_way"

# Train fraction for an unstratified split; the rest is divided evenly between val and test.
RANDOM_TRAIN_SHARE = 0.6

# Groups with at most this many rows are ranked in a single task.
LARGE_GROUP_ROWS = 100_000

# Minimum rows per label to stratify, and minimum holdout rows per label for a validation set.
_MIN_ROWS_TO_STRATIFY = 4
_MIN_HOLDOUT_FOR_VALIDATION = 2


@dataclass(frozen=True)
class SplitRatios:
    """The holdout fraction and the fraction of the holdout used for test. Defaults to 80/15/5.

    With ``fallbacks``, the holdout has at least as many rows as there are labels, and inputs too
    small for a three-way stratified split fall back to a two-way or random split. Ratios may be
    fractions or floats.
    """

    held_out: Fraction | float = Fraction(1, 5)
    test_of_held_out: Fraction | float = Fraction(1, 4)
    fallbacks: bool = True

    def __post_init__(self):
        if not (0 <= self.held_out <= 1 and 0 <= self.test_of_held_out <= 1):
            raise ValueError(f"shares must lie between 0 and 1, got {self}")


def split_rows(
    df: DataFrame,
    label: str | None = "sentiment",
    id_col: str = "review_id",
    shares: SplitRatios = SplitRatios(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split`` column stratified by ``label``, or a random 60/20/20 split if it is None.

    Only ids are shuffled, and only for the two pools per label that contain a split boundary. This
    gives each label's maximum sort key in train and val, which serve as thresholds for all rows.
    ``df`` is counted, scanned twice for its id and label and once in full, so pass a materialized
    table.
    """
    keyed_df = _with_cell_keys(df, F.lit(0), label, id_col, seed, df.count())
    pool_size = F.col("_pool_rows")
    sort_key = F.col("_draw")
    boundaries = {TRAIN: F.col("_train_end"), VAL: F.col("_val_end")}
    has_boundary = boundaries[TRAIN].between(1, pool_size) | boundaries[VAL].between(
        1, pool_size
    )
    cells_df = _compute_split_boundaries(keyed_df, shares, stratified=label is not None)
    boundary_cells_df = broadcast_if_small(cells_df.filter(has_boundary))

    def max_sort_key(split: str) -> Column:
        return F.max(F.when(F.col("_place") <= boundaries[split], sort_key)).alias(
            f"_last_{split}"
        )

    ranked_df = _with_pool_positions(keyed_df.join(boundary_cells_df, "_cell"))
    if (
        label is not None
        and boundary_cells_df.filter(F.col("method") == RANDOM).isEmpty()
    ):
        thresholds_df = broadcast_if_small(
            ranked_df.groupBy("_cell._label").agg(*map(max_sort_key, boundaries))
        )
        keyed_df = keyed_df.join(
            thresholds_df, F.col(label).eqNullSafe(F.col("_label")), "left"
        )
        thresholds = [F.col(f"_last_{split}") for split in boundaries]
    else:
        thresholds_df = compute_once(ranked_df.agg(*map(max_sort_key, boundaries)))
        thresholds = [
            thresholds_df.select(f"_last_{split}").scalar() for split in boundaries
        ]
    return keyed_df.select(
        *df.columns, _split_name(*[sort_key <= threshold for threshold in thresholds])
    )


def split_groups(
    df: DataFrame,
    group_col: str,
    label: str = "sentiment",
    id_col: str = "review_id",
    shares: SplitRatios = SplitRatios(),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split each group independently, treating null as its own group.

    Adds the group's ``method``, ``train_rows``, ``val_rows`` and ``test_rows``, and the row's
    ``split``. Small groups have one cell per label. Only large groups are bucketed, which
    distributes them across tasks without affecting the result.
    """
    group_sizes_df = df.groupBy(F.col(group_col).alias("_large")).agg(
        F.count("*").alias("_size")
    )
    large_groups_df = broadcast_if_small(
        group_sizes_df.filter(F.col("_size") > LARGE_GROUP_ROWS)
    )
    max_group_size = large_groups_df.agg(F.max("_size")).first()[0] or 0
    joined_df = df.join(
        large_groups_df, F.col(group_col).eqNullSafe(F.col("_large")), "left"
    )
    keyed_df = _with_cell_keys(
        joined_df, F.col(group_col), label, id_col, seed, max_group_size
    )
    bucket = F.when(F.col("_size").isNotNull(), F.col("_cell._bucket")).otherwise(0)
    keyed_df = keyed_df.withColumn("_cell", F.col("_cell").withField("_bucket", bucket))
    ranked_df = _with_pool_positions(
        keyed_df.join(
            _compute_split_boundaries(keyed_df, shares, stratified=True), "_cell"
        )
    )
    position = F.col("_place")
    split = _split_name(position <= F.col("_train_end"), position <= F.col("_val_end"))
    return ranked_df.select(
        *df.columns, "method", "train_rows", "val_rows", "test_rows", split
    )


def assign_folds(
    df: DataFrame,
    num_folds: int,
    label: str = "sentiment",
    id_col: str = "review_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a 1-based ``fold`` column. Fold sizes differ by at most one, overall and per label.

    Rows are assigned round-robin, ordered by label and randomly within each label. Pass a
    materialized table.
    """
    keyed_df = _with_cell_keys(df, F.lit(0), label, id_col, seed, df.count())
    cells_df = with_running_total(
        keyed_df.groupBy("_cell").count(), "_cell", F.col("count")
    )
    offsets_df = cells_df.selectExpr("_cell", "_cell AS _pool", "before AS _before")
    fold = (F.col("_before") + F.col("_place") - 1) % num_folds + 1
    ranked_df = _with_pool_positions(
        keyed_df.join(broadcast_if_small(offsets_df), "_cell")
    )
    return ranked_df.select(*df.columns, fold.cast("int").alias("fold"))


def _split_name(in_train: Column, in_train_or_val: Column) -> Column:
    return (
        F.when(in_train, TRAIN)
        .when(in_train_or_val, VAL)
        .otherwise(TEST)
        .alias("split")
    )


def _with_cell_keys(
    df: DataFrame,
    group_key: Column,
    label: str | None,
    id_col: str,
    seed: int,
    rows: int,
) -> DataFrame:
    """Add the sort key ``_draw`` and the join key ``_cell``, a struct so joins are null-safe."""
    random_value = deterministic_random(id_col, seed, "split")
    stratum = F.col(label) if label else F.lit(0)
    bucket = random_bucket(random_value, rows)
    cell_key = F.struct(
        group_key.alias("_group"), stratum.alias("_label"), bucket.alias("_bucket")
    )
    return df.withColumns(
        {"_draw": F.struct(random_value.alias("draw"), id_col), "_cell": cell_key}
    )


def _with_pool_positions(rows: DataFrame) -> DataFrame:
    """Add ``_place``, the 1-based row number within each pool."""
    pool_window = Window.partitionBy("_pool").orderBy("_draw")
    return rows.withColumn("_place", F.row_number().over(pool_window))


def _compute_split_boundaries(
    rows: DataFrame, shares: SplitRatios, stratified: bool
) -> DataFrame:
    """Return each cell's group split sizes, pool, and train and val end positions in that pool."""
    cells_df = _with_split_sizes(_count_rows_per_cell(rows), shares, stratified)
    holdout_rows = F.col("val_rows") + F.col("test_rows")
    test_rows = F.col("test_rows")
    cells_df = _allocate_by_largest_remainder(
        cells_df, "_label_held_out", holdout_rows, F.col("_label_rows"), F.col("_n")
    )
    cells_df = _allocate_by_largest_remainder(
        cells_df, "_label_test", test_rows, F.col("_label_held_out"), holdout_rows
    )
    is_stratified = F.col("method") != RANDOM

    def compute_boundary(group_rows_after: Column, label_rows_after_col: str) -> Column:
        group_boundary = F.col("_n") - group_rows_after - F.col("_before_in_group")
        label_boundary = (
            F.col("_label_rows")
            - F.col(label_rows_after_col)
            - F.col("_before_in_label")
        )
        return F.when(is_stratified, label_boundary).otherwise(group_boundary)

    return cells_df.select(
        *["_cell", "method", "train_rows", "val_rows", "test_rows"],
        F.struct("_group", F.when(is_stratified, F.col("_label")), "_bucket").alias(
            "_pool"
        ),
        F.when(is_stratified, F.col("_rows"))
        .otherwise(F.col("_bucket_rows"))
        .alias("_pool_rows"),
        compute_boundary(holdout_rows, "_label_held_out").alias("_train_end"),
        compute_boundary(test_rows, "_label_test").alias("_val_end"),
    )


def _count_rows_per_cell(rows: DataFrame) -> DataFrame:
    """Return per-cell row counts and offsets, plus group row (``_n``) and label (``_k``) counts.

    The window functions run over a group's aggregated cells, never over its individual rows.
    """
    group_window = Window.partitionBy("_group")
    label_window = Window.partitionBy("_group", "_label")
    ordered_window = group_window.orderBy("_bucket")
    row_sum = F.sum("_rows")
    bucket_rows = row_sum.over(
        ordered_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    count_exprs = {
        "_before_in_label": row_sum.over(label_window.orderBy("_bucket"))
        - F.col("_rows"),
        "_label_rows": row_sum.over(label_window),
        "_before_in_group": row_sum.over(ordered_window) - bucket_rows,
        "_bucket_rows": bucket_rows,
    }
    return (
        rows.groupBy("_cell")
        .agg(F.count("*").alias("_rows"))
        .select("*", "_cell.*")
        .repartition("_group")
        .withColumns(count_exprs)
        .withColumns(
            {"_n": row_sum.over(group_window), "_k": _sum_over_labels(F.lit(1))}
        )
    )


def _with_split_sizes(
    cells_df: DataFrame, shares: SplitRatios, stratified: bool
) -> DataFrame:
    """Add the split method and split sizes for a group with ``_n`` rows and ``_k`` labels."""
    num_rows, num_labels, holdout_rows, method = map(
        F.col, ("_n", "_k", "_held_out", "method")
    )
    required_labels = num_labels if shares.fallbacks else F.lit(0)
    cells_df = cells_df.withColumn(
        "_held_out",
        F.greatest(_ceil_fraction(num_rows, shares.held_out), required_labels),
    )
    cells_df = cells_df.withColumn(
        "method",
        F.when(
            (num_rows < _MIN_ROWS_TO_STRATIFY * required_labels)
            | F.lit(not stratified),
            RANDOM,
        )
        .when(holdout_rows < _MIN_HOLDOUT_FOR_VALIDATION * required_labels, TWO_WAY)
        .otherwise(THREE_WAY),
    )
    train_rows = F.when(
        method == RANDOM, F.rint(num_rows * RANDOM_TRAIN_SHARE).cast("bigint")
    )
    cells_df = cells_df.withColumn(
        "train_rows", train_rows.otherwise(num_rows - holdout_rows)
    )
    remaining_rows = num_rows - F.col("train_rows")
    val_rows = (
        F.when(method == RANDOM, F.rint(remaining_rows / 2).cast("bigint"))
        .when(method == TWO_WAY, 0)
        .otherwise(
            remaining_rows - _ceil_fraction(remaining_rows, shares.test_of_held_out)
        )
    )
    return cells_df.withColumn("val_rows", val_rows).withColumn(
        "test_rows", remaining_rows - F.col("val_rows")
    )


def _ceil_fraction(count: Column, share: Fraction | float) -> Column:
    """Return ``ceil(count * share)`` using integer math; with floats, 7% of 100 rounds up to 8."""
    share = Fraction(share).limit_denominator(1_000_000)
    return _int_divide(
        count * share.numerator + share.denominator - 1, F.lit(share.denominator)
    )


def _allocate_by_largest_remainder(
    cells_df: DataFrame,
    output: str,
    target_rows: Column,
    label_weight: Column,
    votes: Column,
) -> DataFrame:
    """Allocate a group's ``target_rows`` across its labels using the largest remainder method.

    Each label's proportion is its ``label_weight`` divided by ``votes``, the group's total weight.
    """
    quota_numerator = target_rows.cast("decimal(18,0)") * label_weight.cast(
        "decimal(18,0)"
    )
    votes = F.greatest(votes, F.lit(1))
    cells_df = cells_df.withColumns(
        {
            "_whole": _int_divide(quota_numerator, votes),
            "_remainder": (quota_numerator % votes).cast("bigint"),
        }
    )
    remainder_window = Window.partitionBy("_group").orderBy(
        F.desc("_remainder"), "_label"
    )
    gets_extra_row = F.dense_rank().over(
        remainder_window
    ) <= target_rows - _sum_over_labels(F.col("_whole"))
    return cells_df.withColumn(output, F.col("_whole") + gets_extra_row.cast("int"))


def _sum_over_labels(value: Column) -> Column:
    """Sum ``value`` once per label in each group. It must be constant across a label's cells."""
    once_per_label = F.when(F.col("_before_in_label") == 0, value)
    return F.sum(once_per_label).over(Window.partitionBy("_group"))


def _int_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
