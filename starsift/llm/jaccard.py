"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings.

Under any global ordering of shingles, two sets with similarity at least ``t`` share one of their
first ``n - ceil(t n) + 1`` shingles. Because this holds for every ordering, the filters can be
intersected without false negatives (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). The join has four stages:

1. Deduplicate identical sets, then prune sets that cannot have a match with a prefix filter in hash
   order, which needs no frequency counts.
2. Compute prefixes for the remaining sets under several orderings that put rare shingles first, so
   that boilerplate does not generate candidates. Each ordering breaks frequency ties differently.
3. Group sets with similar prefixes into blocks of bounded size. Two blocks form a candidate pair if
   they share a prefix shingle under every ordering. A tile contains one block and some of the
   smaller blocks paired with it.
4. Within each tile, intersect the filters for each pair of sets and verify the pairs that pass.

Document pairs are never materialized as rows: each tile emits link counts and a spanning forest.
Each row holds at most one set, because Spark limits its buffers by row count rather than bytes.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsift.llm import jaccard_tiles as tiles
from starsift.llm.batches import annotate, column, build_list_array, sizes_to_offsets
from starsift.llm.components import connected_components
from starsift.llm.steps import settle
from starsift.llm.words import Words, distinct
from starsift.session import unless_set
from starsift.sources.small_tables import broadcast_if_small

# The initial filter extends the prefix by one shingle per this many, and requires one extra match
# for each. Otherwise a single common phrase would let most long documents pass.
_PREFIX_EXTENSION = 25

# Target batch size for reading and writing materialized sets, and the size of one shingle, in bytes.
_PIECE_BYTES, _SHINGLE_BYTES = 16 << 20, 9


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = Words.of(pc.ascii_lower(texts))
    hashes, _ = words.windows(width)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        distinct(hashes[start : start + count])
        for start, count in zip(words.offsets, counts)
    ]


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than ``width``
    words produces one shingle; null or blank text produces none and is never linked. Shingles and
    sets are compared by 64-bit hash. ``orders`` (at most 7) and the two block size limits affect
    only performance.
    """

    threshold: float = 0.8
    width: int = 5
    orders: int = 3
    block_sets: int = 1024
    block_shingles: int = 1 << 19

    def __post_init__(self):
        if not (0 < self.threshold <= 1 and self.width >= 1 and 1 <= self.orders <= 7):
            raise ValueError(
                "need a threshold in (0, 1], a positive width and 1 to 7 orders"
            )

    def components(
        self, docs: DataFrame, id_col: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id, n_links, n_rows`` for each document.

        ``component_id`` is the smallest id in the connected component. ``n_links`` counts the other
        directly linked documents, including exact duplicates. Rows with the same id and shingle set
        are merged and counted in ``n_rows``; different sets with the same id get separate rows.
        Rows with a null id are dropped, and other columns are ignored.
        """
        return self._join(docs, id_col, text, self._all_links)

    def deduplicate(
        self, docs: DataFrame, id_col: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep one row, with all its columns, for the smallest document id in each component.

        All rows with a null id are kept. Link counts are not needed here, so the cost of a large
        near-duplicate cluster is roughly linear in its size rather than quadratic.
        """
        components = self._join(docs, id_col, text, self._spanning_links)
        doc_status = components.groupBy(F.col("doc_id").alias("id")).agg(
            F.every(F.col("component_id") != F.col("doc_id")).alias("goes"),
            F.sum("n_rows").alias("n_rows"),
        )
        duplicate_ids = settle(doc_status.filter("goes OR n_rows > 1"))

        def filter_docs(ids: DataFrame, how: str) -> DataFrame:
            ids = broadcast_if_small(ids.select(F.col("id").alias(id_col)))
            return docs.join(ids, id_col, how).select(*map(column, docs.columns))

        deduplicated = filter_docs(
            duplicate_ids.filter("NOT goes"), "left_semi"
        ).dropDuplicates([id_col])
        return filter_docs(duplicate_ids, "left_anti").union(deduplicated)

    def _join(
        self, docs: DataFrame, id_col: str, text: str, find_links: Callable
    ) -> DataFrame:
        docs = docs.select(
            column(id_col).cast("long").alias("doc_id"), column(text).alias("text")
        )
        docs = docs.filter("doc_id IS NOT NULL")
        rows = self._shingled(docs, lambda size: 0).drop("shingles")
        doc_sets = settle(rows.groupBy(*rows.columns).agg(F.count("*").alias("n_rows")))
        sets = settle(
            doc_sets.filter("n_shingles > 0")
            .groupBy("set_id", "n_shingles")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        )

        prefixed_sets = self._prefixed(docs, self._screened(docs, sets))
        with _limit_batch_sizes(prefixed_sets):
            links = find_links(prefixed_sets)
        link_counts = links.groupBy("set_id", "doc_id").agg(
            F.sum("partners").alias("partners")
        )
        linked_sets = link_counts.join(
            _components_from_links(links), "doc_id", "left"
        ).drop("doc_id")
        set_components = sets.join(linked_sets, "set_id", "left").selectExpr(
            "set_id",
            "coalesce(component, doc_id) AS component",
            "copies - 1 + coalesce(partners, 0) AS links",
        )
        # Materialize both sides so Spark can split join partitions skewed by heavily duplicated sets.
        return doc_sets.join(
            settle(set_components.filter("links > 0")), "set_id", "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "coalesce(links, 0) AS n_links",
            "n_rows",
        )

    @property
    def _fraction(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _least_overlap(self) -> Column:
        """The minimum number of shingles a set must share with any matching set."""
        numerator, denominator = self._fraction.as_integer_ratio()
        return F.expr(
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )

    def _shingled(self, docs: DataFrame, prefix_len_fn: Callable) -> DataFrame:
        """Return each document's set hash, set size and first ``prefix_len_fn(size)`` shingles."""

        def compute_shingles(texts: pa.Array) -> tuple:
            sets = shingle_sets(texts, self.width)
            ids = np.fromiter(map(xxhash.xxh3_64_intdigest, sets), np.uint64)
            sizes = np.fromiter(map(len, sets), np.int64)
            counts = np.minimum(prefix_len_fn(sizes), sizes)
            prefixes = np.concatenate(
                [shingles[:count] for shingles, count in zip(sets, counts)]
            )
            return (
                ids.view(np.int64),
                sizes,
                build_list_array(sizes_to_offsets(counts), prefixes.view(np.int64)),
            )

        schema = "set_id long, n_shingles long, shingles array<long>"
        return annotate(docs, "text", compute_shingles, schema, keep=["doc_id"])

    def _screened(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the sets that may have a match, using a prefix filter in hash order.

        It is enough to count the shingles unique to each set's prefix. Each belongs to a single
        set, so no join back to the postings is needed, and common shingles are partially aggregated
        before the shuffle.
        """
        numerator, denominator = (1 - self._fraction).as_integer_ratio()
        prefixes = self._shingled(
            docs, lambda n: n * numerator // denominator + 1 + n // _PREFIX_EXTENSION
        )
        unmatched_counts = (
            prefixes.select("set_id", F.explode("shingles").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_owner"))
            .filter("set_id = last_owner")
            .groupBy("set_id")
            .count()
        )
        size = F.col("n_shingles")
        overlap = self._least_overlap
        # The smallest possible matching set has the shortest extension, and so the fewest matches.
        max_unmatched = (
            size
            - overlap
            + F.floor(size / _PREFIX_EXTENSION)
            - F.floor(overlap / _PREFIX_EXTENSION)
        )
        sets_with_counts = sets.join(unmatched_counts, "set_id", "left")
        return settle(
            sets_with_counts.filter(F.zeroifnull("count") <= max_unmatched).drop(
                "count"
            )
        )

    def _prefixed(self, docs: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the sets with their shared ``shingles``, ``prefixes`` flags and an ``anchor``.

        Shingles unique to one set sort first in every ordering and can never match, so only their
        count matters.
        """
        texts = docs.join(
            broadcast_if_small(sets.select("doc_id")), "doc_id", "left_semi"
        )
        full_sets = self._shingled(texts, lambda size: size)
        postings = full_sets.select("set_id", F.explode("shingles").alias("shingle"))
        counts = postings.groupBy("shingle").count().filter("count > 1")
        frequency_tiers = settle(
            counts.select("shingle", F.log2("count").cast("byte").alias("tier"))
        )
        shared_shingles = (
            postings.join(frequency_tiers, "shingle")
            .repartition("set_id")
            .groupBy("set_id")
            .agg(F.collect_set(F.struct("shingle", "tier")).alias("shared"))
            .join(sets.withColumn("overlap", self._least_overlap), "set_id")
            .filter("size(shared) >= overlap")
            .select(
                *tiles.SET_METADATA_COLUMNS, "overlap", "shared.shingle", "shared.tier"
            )
        )
        mark_prefixes = partial(tiles.mark_prefixes, orders=self.orders)
        with _limit_batch_sizes(sets):
            return settle(
                shared_shingles.mapInArrow(mark_prefixes, tiles.PREFIXED_SET_SCHEMA)
            )

    def _all_links(self, sets: DataFrame) -> DataFrame:
        blocks = self._blocks(sets)
        return self._verified(blocks, self._meetings(blocks))

    def _spanning_links(self, sets: DataFrame) -> DataFrame:
        """Return a subset of links that produces the same components as the full set.

        The blocks of a skewed anchor are first compared only with one hub block for that anchor.
        Sets that end up in the same large component are then regrouped and never compared with
        each other again.
        """
        skewed_anchors = settle(self._crowded(sets))
        if skewed_anchors.isEmpty():
            return self._all_links(sets)
        blocks = self._blocks(sets.join(skewed_anchors, "anchor", "left_semi"))
        block_names = settle(blocks.select("anchor", "name").distinct())
        hubs = block_names.groupBy("anchor").agg(F.min("name").alias("name"))
        spokes = block_names.join(hubs.toDF("anchor", "hub"), "anchor").filter(
            "name != hub"
        )
        hub_pairs = self._meetings(settle(blocks.join(hubs, "name", "left_semi")))
        initial_links = self._verified(
            blocks, hub_pairs.union(spokes.select("name", "hub"))
        )

        components = _components_from_links(initial_links)
        large_components = (
            components.groupBy("component")
            .count()
            .filter(F.col("count") > self.block_sets)
        )
        large_component_docs = settle(
            components.join(settle(large_components), "component", "left_semi")
        )
        labelled_sets = sets.join(large_component_docs, "doc_id", "left")
        regrouped_sets = labelled_sets.withColumn(
            "anchor", F.coalesce("component", "anchor")
        )
        blocks = self._blocks(regrouped_sets, "component")
        return initial_links.union(self._verified(blocks, self._meetings(blocks)))

    @property
    def _load(self) -> Column:
        """The size of a group of sets, as a multiple of block capacity."""
        return F.greatest(
            F.count("*") / self.block_sets,
            F.sum(F.length("prefixes")) / self.block_shingles,
        )

    def _crowded(self, sets: DataFrame) -> DataFrame:
        """Return the skewed anchors that need multiple blocks, with the block count in ``parts``."""
        return (
            sets.groupBy("anchor")
            .agg(F.ceil(self._load).alias("parts"))
            .filter("parts > 1")
        )

    def _blocks(self, sets: DataFrame, shared_name_expr: str = "NULL") -> DataFrame:
        """Partition each anchor's sets into size-limited blocks, adding ``block`` and ``name``.

        ``name`` defaults to the block id. Blocks that need not be compared with each other share a
        name, given by ``shared_name_expr``.
        """
        shared_name = F.expr(shared_name_expr).cast("long")
        block_id = F.xxhash64(
            "anchor", F.zeroifnull(F.pmod("set_id", "parts")), shared_name
        )
        return settle(
            sets.join(broadcast_if_small(self._crowded(sets)), "anchor", "left")
            .withColumns({"block": block_id, "name": F.coalesce(shared_name, block_id)})
            .select("anchor", "block", "name", *tiles.SET_COLUMNS)
            .repartition("block")
            .sortWithinPartitions("block")
        )

    def _meetings(self, blocks: DataFrame) -> DataFrame:
        """Return candidate pairs of block names as ``first, second``.

        Includes pairs that pass the prefix filter under every ordering, plus self-pairs for
        comparisons within a block.
        """
        postings = (
            blocks.select("name", "shingles", "prefixes")
            .mapInArrow(tiles.block_prefixes, tiles.POSTING_SCHEMA)
            .repartition("shingle")
            .groupBy("name", "shingle")
            .agg(F.bit_or("orders"))
        )
        cross_block_pairs = (
            postings.toDF("first", "shingle", "first_orders")
            .join(postings.toDF("second", "shingle", "second_orders"), "shingle")
            .filter("first < second")
            .groupBy("first", "second")
            .agg(F.expr("bit_or(first_orders & second_orders)").alias("orders"))
            .filter(F.col("orders") == (1 << self.orders) - 1)
        )
        self_join_blocks = (
            blocks.filter("name = block").groupBy("name").count().filter("count > 1")
        )
        return cross_block_pairs.drop("orders").union(
            self_join_blocks.select("name", "name")
        )

    def _tiles(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        """Assign blocks to tiles, returning ``host, tile, block``. Tile -1 is the host's self-join.

        The larger block of each pair is the ``host`` and the smaller is the ``guest``. Guests are
        packed into a tile until they total half a block, which avoids replicating a large block for
        every small block it is paired with.
        """
        block_loads = settle(
            blocks.groupBy("name", "block").agg(self._load.alias("load"))
        )
        block_info = block_loads.select("name", F.struct("load", "block"))
        host_window = Window.partitionBy("host").orderBy("load", "block")
        preceding_load = F.sum("load").over(host_window) - F.col("load")
        tile_id = F.when(F.col("block") == F.col("host"), -1).otherwise(
            F.floor(2 * preceding_load)
        )
        return settle(
            block_pairs.join(block_info.toDF("first", "one"), "first")
            .join(block_info.toDF("second", "other"), "second")
            .selectExpr(
                "greatest(one, other).block AS host", "least(one, other) AS guest"
            )
            .select("host", "guest.*")
            .withColumn("tile", tile_id)
            .select("host", "tile", F.explode(F.array("host", "block")).alias("block"))
            .distinct()
        )

    def _verified(self, blocks: DataFrame, block_pairs: DataFrame) -> DataFrame:
        verify = partial(tiles.link, threshold=self._fraction, orders=self.orders)
        # A join buffers all matches for a row. With this sort-merge join, that is a single block.
        return settle(
            self._tiles(blocks, block_pairs)
            .join(blocks.hint("merge"), "block")
            .selectExpr("host", "tile", "block != host AS is_guest", *tiles.SET_COLUMNS)
            .repartition("host", "tile")
            .sortWithinPartitions("host", "tile", "is_guest")
            .mapInArrow(verify, tiles.LINK_SCHEMA)
        )


def _limit_batch_sizes(sets: DataFrame) -> AbstractContextManager:
    """Return a context manager that bounds per-task memory when reading or writing ``sets``.

    By default, Spark decodes 4,096 Parquet rows per batch, which exhausts the heap for long texts.
    """
    max_shingles = sets.agg(F.max("n_shingles")).first()[0] or 1
    batch_rows = min(max(_PIECE_BYTES // (max_shingles * _SHINGLE_BYTES), 1), 4096)
    parquet_conf = {
        "spark.sql.parquet.columnarReaderBatchSize": str(batch_rows),
        "parquet.block.size": str(_PIECE_BYTES),
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": str(batch_rows),
    }
    return unless_set(sets.sparkSession, parquet_conf)


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(links.select("doc_id", "root")).toDF(
        "doc_id", "component"
    )
