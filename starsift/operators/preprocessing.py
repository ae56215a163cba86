"""Normalize text for model input and derive the lemma dictionary."""

from copy import copy

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.text import clean_text, separate_clitics, tokenize_cleaned
from starsift.functions.word_batches import group_by_row, tokenize_on_spaces
from starsift.operators.lookup import LookupTable
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import create_small_df
from starsift.sources.store import Saveable

# Maps regular English plural suffixes to their singular forms.
PLURAL_SUFFIXES = {
    "s": "",
    "ses": "s",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

_NORMALIZED_COLUMNS = ("processed_text", "token_count")


class Preprocessor(Saveable):
    """Removes stop words and lemmatizes nouns with one case-sensitive lookup per token.

    ``stop_words`` has a column ``word``; ``lemmas`` has the columns ``token`` and ``lemma``.
    """

    def __init__(self, stop_words: DataFrame, lemmas: DataFrame | None = None):
        if lemmas is None:
            lemmas = create_small_df(
                stop_words.sparkSession, [], "token string, lemma string"
            )
        self.stop_words = stop_words.select("word")
        self.lemmas = lemmas.select("token", "lemma")
        # Stop words map to the empty string, which takes precedence over any lemma for that token.
        replacements = stop_words.select(
            F.col("word").alias("token"), F.lit("").alias("lemma")
        )
        self._replacements = LookupTable(
            replacements.union(self.lemmas), "token", F.col("lemma")
        )
        self._in_arrow = False

    def in_arrow(self) -> "Preprocessor":
        """Return a copy that uses an Arrow UDF, for jobs that already run Python workers.

        It gives the same results at a lower per-row cost. Lists too large to inline still use a join.
        """
        clone = copy(self)
        clone._in_arrow = self._replacements.inlined is not None
        return clone

    def normalize(self, df: DataFrame, id_col: str, tokens: Column) -> DataFrame:
        """Add ``processed_text`` and ``token_count`` for text that is already tokenized."""
        replaced = self._replacements.translate(
            df, id_col, tokens, "_tokens", keep_unknown=True
        )
        filtered = replaced.withColumn("_tokens", F.array_remove("_tokens", ""))
        return filtered.withColumns(
            {
                "processed_text": F.array_join("_tokens", " "),
                "token_count": F.size("_tokens"),
            }
        ).drop("_tokens")

    def normalize_cleaned(
        self, df: DataFrame, id_col: str, cleaned: Column, *prefix_tokens: Column
    ) -> DataFrame:
        """Tokenize ``cleaned``, prepend any ``prefix_tokens`` and :meth:`normalize` the result."""
        if not self._in_arrow:
            return self.normalize(
                df, id_col, F.concat(*prefix_tokens, tokenize_cleaned(cleaned))
            )
        spaced_tokens = F.concat_ws(" ", *prefix_tokens, separate_clitics(cleaned))
        normalized = df.withColumn(
            "_normalized",
            _build_normalized_struct(self._replacements.inlined, spaced_tokens),
        )
        output_cols = {name: F.col("_normalized")[name] for name in _NORMALIZED_COLUMNS}
        return normalized.withColumns(output_cols).drop("_normalized")

    def process(
        self, df: DataFrame, id_col: str, text_col: str = "review_text"
    ) -> DataFrame:
        """Clean and tokenize raw text, then :meth:`normalize` it."""
        return self.normalize_cleaned(df, id_col, clean_text(F.col(text_col)))

    def write_to(self, path: str) -> None:
        self.stop_words.write.parquet(f"{path}/stop_words")
        self.lemmas.write.parquet(f"{path}/lemmas")

    @classmethod
    def read_from(cls, spark: SparkSession, path: str) -> "Preprocessor":
        return cls(
            *(
                spark.read.parquet(f"{path}/{table}")
                for table in ("stop_words", "lemmas")
            )
        )


def _build_normalized_struct(
    replacements: dict[str, str], spaced_tokens: Column
) -> Column:
    """Compute the :meth:`Preprocessor.normalize` output columns as a struct, using an Arrow UDF."""
    lookup_keys = pa.array(replacements.keys(), pa.string())
    lemmas = pa.array(replacements.values(), pa.string())

    @F.arrow_udf("processed_text string, token_count int")
    def normalize_tokens(texts: pa.Array) -> pa.Array:
        row_ids, token_ids, vocabulary = tokenize_on_spaces(texts)
        replaced = pc.coalesce(
            lemmas.take(pc.index_in(vocabulary, lookup_keys)), vocabulary
        )
        keep_mask = pc.binary_length(replaced).to_numpy()[token_ids] > 0
        row_tokens = group_by_row(
            replaced.take(token_ids[keep_mask]), row_ids[keep_mask], len(texts)
        )
        fields = [pc.binary_join(row_tokens, " "), row_tokens.value_lengths()]
        return pa.StructArray.from_arrays(fields, _NORMALIZED_COLUMNS)

    return normalize_tokens(spaced_tokens)


def english_stop_words(spark: SparkSession) -> DataFrame:
    """Return Spark's default English stop words, for callers without a custom list."""
    return create_small_df(
        spark, zip(StopWordsRemover.loadDefaultStopWords("english")), "word string"
    )


def derive_plural_lemmas(df: DataFrame, text_col: str = "review_text") -> DataFrame:
    """Build a ``token, lemma, occurrences`` table of plurals whose singular is also in the corpus.

    If several suffixes match, use the shortest singular, breaking ties by code point order.
    """
    token = F.col("token")
    tokens = df.select(
        F.explode(tokenize_cleaned(clean_text(F.col(text_col)))).alias("token")
    )
    words = tokens.filter(~token.contains("'"))
    vocabulary = materialize(
        words.groupBy("token").agg(F.count("*").alias("occurrences"))
    )

    singulars = [
        F.when(token.endswith(plural), F.regexp_replace(token, f"{plural}$", singular))
        for plural, singular in PLURAL_SUFFIXES.items()
    ]
    candidates = vocabulary.withColumn("lemma", F.explode(F.array(*singulars)))
    matched = candidates.join(
        vocabulary.select(token.alias("lemma")), "lemma", "left_semi"
    )
    return matched.groupBy("token").agg(
        F.min_by("lemma", F.struct(F.length("lemma"), "lemma")).alias("lemma"),
        F.max("occurrences").alias("occurrences"),
    )
