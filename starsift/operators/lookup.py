"""Map token arrays through a lookup table, preserving token order."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from starsift.sources.small_tables import (
    SizeLimit,
    broadcast_if_small,
    collect_if_small,
)

INLINE_LIMIT = SizeLimit(rows=50_000, bytes=4 << 20)

_ENTRIES_PER_MAP = 8


class LookupTable:
    """A mapping from string keys to values such as lemmas, word ids or model weights.

    A table within ``INLINE_LIMIT`` is inlined as a query literal, so the lookup is a projection
    with no shuffle. Larger tables are joined to the exploded tokens.
    Duplicate keys resolve to their minimum value.
    """

    def __init__(self, table: DataFrame, key: str, value: Column):
        self._entries = table.select(
            F.col(key).alias("_key"), value.alias("_value")
        ).dropna()
        self.inlined: dict | None = None
        self._maps = self._as_constant()
        if self._maps is None:
            deduplicated = self._entries.groupBy("_key").agg(
                F.min("_value").alias("_value")
            )
            self._entries = broadcast_if_small(deduplicated)

    def translate(
        self,
        df: DataFrame,
        id_col: str,
        tokens: Column,
        output: str,
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Add an ``output`` array column with the lookup value of each token.

        Unmatched tokens become null, or are left unchanged if ``keep_unknown`` is set.
        ``id_col`` must uniquely identify the rows of ``df``, and ``tokens`` must not be null.
        """

        def apply_fallback(value: Column, token: Column) -> Column:
            return F.coalesce(value, token) if keep_unknown else value

        if self._maps is not None:
            values = F.transform(
                tokens, lambda token: apply_fallback(self._value_of(token), token)
            )
            return df.withColumn(output, values)

        exploded = df.select(id_col, F.posexplode(tokens).alias("_position", "_key"))
        indexed_value = F.struct(
            "_position", apply_fallback(F.col("_value"), F.col("_key")).alias("value")
        )
        regrouped = (
            exploded.join(self._entries, "_key", "left")
            .groupBy(id_col)
            .agg(F.sort_array(F.collect_list(indexed_value))["value"].alias("_values"))
        )
        joined = df.join(regrouped, id_col, "left").select(*df.columns, "_values")
        return joined.withColumn(output, F.coalesce("_values", F.array())).drop(
            "_values"
        )

    def _value_of(self, token: Column) -> Column:
        return self._maps[F.pmod(F.hash(token), F.size(self._maps))][token]

    def _as_constant(self) -> Column | None:
        """Inline the entries as small hash-bucketed maps, since Spark scans map keys linearly."""
        entries = collect_if_small(
            self._entries.withColumn("_hash", F.hash("_key")), INLINE_LIMIT
        )
        if entries is None:
            return None
        buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_MAP + 1)]
        for key, value, key_hash in zip(*entries.to_pydict().values()):
            bucket = buckets[key_hash % len(buckets)]
            bucket[key] = min(bucket[key], value) if key in bucket else value
        self.inlined = {
            key: value for bucket in buckets for key, value in bucket.items()
        }
        schema = ArrayType(
            MapType(StringType(), self._entries.schema["_value"].dataType)
        )
        return F.from_json(F.lit(json.dumps(buckets)), schema)
