"""Helpers for building small test corpora. All text in this module is synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from starsift.sources.small_tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    " Two  words\n",
    "no\xa0break line　wide\x85next\x1cfile",
    "ÉCOLE İstanbul straße 日本語のテキスト。次の文！ 🙂🙂",
    "nul\x00inside \\ back\\slash",
    "1234 !!! ...",
]


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_words(
    seed: int, count: int, letters: str = "abcdefghiklmnoprstu"
) -> list[str]:
    """Generate ``count`` random words of two to eight letters."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(count)]


def random_sentences(seed: int, num_sentences: int, length: int = 9, **options) -> str:
    """Generate ``num_sentences`` sentences of ``length`` random words each."""
    words = random_words(seed, num_sentences * length, **options)
    sentences = (
        " ".join(words[start : start + length])
        for start in range(0, len(words), length)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, rows, schema: str = "doc_id long, text string") -> DataFrame:
    """Create a DataFrame with three partitions from tuples."""
    return create_small_df(spark, rows, schema).repartition(3)


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that keys are unique."""
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    """Read one column of an input table into a dict keyed by the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))
