"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary. A document compresses best with the dictionary
for its own language, because its words can be encoded as back-references instead of literals. Text
is lowercased first.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.batches import annotate, column, filter_by_flag, to_utf8_buffers
from starsift.models.sharing import ScopedBroadcast
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import SizeLimit, collect_if_small, create_small_df
from starsift.sources.store import Saveable

UNDETERMINED = "und"
MIN_MARGIN = 0.01
PREDICTION_SCHEMA = "lang_pred string, score double, accepted boolean"

# Far into a long text, the compressor references the text itself and ignores the dictionary, so
# texts are compressed in chunks and the compressed sizes are summed.
_CHUNK_BYTES = 4096
_COMPRESSION_LEVEL = 6
# Without padding, very short texts would be stored uncompressed regardless of the dictionary.
_PADDING = b" " * 64
_MODEL_LIMIT = SizeLimit(rows=2_000, bytes=256 << 20)


@dataclass(frozen=True)
class LanguageIdentifier(Saveable):
    """A language classifier backed by one raw-content compression dictionary per language."""

    dictionaries: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        text: str = "text",
        lang: str = "lang",
        max_excerpts: int = 512,
        excerpt_chars: int = 256,
    ) -> Self:
        """Build each language's dictionary from a sample of up to ``max_excerpts`` labelled texts.

        Each text contributes its middle ``excerpt_chars`` characters. Sampling is by excerpt hash,
        so duplicates count once and the result is independent of row order. Rows with a null
        language or no letters are ignored.
        """
        start = (
            F.greatest((F.length("text") - excerpt_chars) / 2, F.lit(0)).cast("int") + 1
        )
        excerpts_df = (
            docs_df.select(
                column(lang).cast("string").alias("lang"), column(text).alias("text")
            )
            .select("lang", F.substring("text", start, excerpt_chars).alias("excerpt"))
            .filter(F.col("lang").isNotNull() & F.col("excerpt").rlike(r"\p{L}"))
            .withColumn("draw", F.xxhash64("excerpt"))
        )
        # Keep the minimum hash per bucket to avoid shuffling a whole language to a single task.
        buckets = excerpts_df.groupBy("lang", F.pmod("draw", F.lit(max_excerpts)))
        sample_df = buckets.agg(F.min(F.struct("draw", "excerpt")).alias("drawn"))
        sorted_excerpts = F.sort_array(F.collect_list("drawn"))["excerpt"]
        content = (
            F.lower(F.array_join(sorted_excerpts, " ")).cast("binary").alias("content")
        )
        return cls._from_table(materialize(sample_df.groupBy("lang").agg(content)))

    def predict(
        self,
        docs_df: DataFrame,
        text: str = "text",
        min_margin: float = MIN_MARGIN,
        keep: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the ``keep`` columns (default: all) plus ``lang_pred, score, accepted`` per row.

        ``score`` is the margin: the fraction of bytes the best dictionary saves over the runner-up,
        which may be compression with no dictionary. Predictions below ``min_margin`` are returned
        but not accepted, and ties are broken alphabetically. Null texts and texts without letters
        are ``und`` and not accepted. If the model has no languages, all other texts are ``und`` but
        accepted, as there is no basis for rejecting them. Existing output columns are overwritten.
        """
        broadcast_model = ScopedBroadcast(
            docs_df.sparkSession, type(self)(self.dictionaries)
        )

        def classify_batch(texts: pa.Array) -> tuple:
            return broadcast_model.value._classify(texts, min_margin)

        return annotate(docs_df, text, classify_batch, PREDICTION_SCHEMA, keep)

    def apply(
        self, docs_df: DataFrame, text: str = "text", min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter to rows with an accepted language prediction, leaving their columns unchanged."""
        return filter_by_flag(
            docs_df, lambda *args: self.predict(*args, min_margin), "accepted", text
        )

    def write_to(self, path: str) -> None:
        rows = self.dictionaries.items()
        create_small_df(
            SparkSession.active(), rows, "lang string, content binary"
        ).write.parquet(path)

    @classmethod
    def read_from(cls, spark: SparkSession, path: str) -> Self:
        return cls._from_table(spark.read.parquet(path))

    @classmethod
    def _from_table(cls, dictionaries_df: DataFrame) -> Self:
        rows = collect_if_small(dictionaries_df, _MODEL_LIMIT)
        if rows is None:
            raise ValueError(
                f"the dictionaries exceed {_MODEL_LIMIT}; are the labels languages?"
            )
        return cls(dict(sorted(zip(*rows.to_pydict().values()))))

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, followed by a baseline with no dictionary."""
        zstd_dicts = [
            zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
            for content in self.dictionaries.values()
        ]
        return [
            zstandard.ZstdCompressor(_COMPRESSION_LEVEL, zstd_dict)
            for zstd_dict in [*zstd_dicts, None]
        ]

    def _classify(self, texts: pa.Array, min_margin: float) -> tuple:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        if not self.dictionaries:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), has_letters

        data, offsets = to_utf8_buffers(pc.utf8_lower(texts))
        chunk_rows, chunks = [], []
        for row in np.flatnonzero(has_letters):
            for start in range(offsets[row], offsets[row + 1], _CHUNK_BYTES):
                chunk_rows.append(row)
                chunk = data[start : min(start + _CHUNK_BYTES, offsets[row + 1])]
                chunks.append(_PADDING + chunk.tobytes())
        sizes = np.ones((len(self._compressors), len(texts)))
        for compressed_sizes, compressor in zip(sizes, self._compressors):
            np.add.at(
                compressed_sizes,
                chunk_rows,
                [len(compressor.compress(chunk)) for chunk in chunks],
            )

        margins = np.maximum(1 - sizes[:-1].min(axis=0) / np.sort(sizes, axis=0)[1], 0)
        predictions = np.array(list(self.dictionaries), object)[
            sizes[:-1].argmin(axis=0)
        ]
        accepted = has_letters & (margins >= min_margin)
        return np.where(has_letters, predictions, UNDETERMINED), margins, accepted
