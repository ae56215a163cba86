"""Quality rules with thresholds calibrated to bound the false rejection rate of good documents.

The thresholds of all rules tighten together over a sequence of strictness levels. In each stratum,
such as a language, the levels are tested on labelled documents from least to most strict, using an
exact binomial bound on the false rejection rate, and testing stops at the first level that fails.
Fixed-sequence testing spends its error budget only once; across strata the budget is split
(Bonferroni correction). Any level that passed may then be selected (Angelopoulos et al., "Learn
then Test", 2021).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import (
    annotate,
    column,
    sizes_to_offsets,
    offsets_to_segment_ids,
    filter_by_flag,
    to_utf8_buffers,
)
from starsift.llm.binomial import clopper_pearson_upper_bound
from starsift.llm.words import Words, distinct, mix64
from starsift.sources.scratch import materialize
from starsift.sources.small_tables import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SIGNAL_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_lines long, n_letterless_words long, n_capital_words long"
)
CERTIFICATE_SCHEMA = (
    "stratum string, level int, good long, good_rejected long, bad long, bad_rejected long, "
    "risk_bound double"
)


class QualityRule(NamedTuple):
    """Rejects a document if ``count / per`` exceeds a threshold between ``mild`` and ``strict``."""

    name: str
    count: str
    per: str
    mild: float
    strict: float


RULES = (
    QualityRule("symbols", "n_symbols", "word_chars", 0.3, 0.015),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.9, 0.3),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.5, 0.35),
    QualityRule("letterless_words", "n_letterless_words", "n_words", 0.8, 0.15),
    QualityRule("capitals", "n_capital_words", "n_words", 0.95, 0.4),
    QualityRule("long_words", "word_chars", "n_words", 40.0, 12.0),
)


def measure(
    docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``keep`` columns (default: all) plus quality signals and ``base_failed``.

    The signals in ``SIGNAL_SCHEMA`` are computed over the full text. Words are delimited by ASCII
    whitespace; a null text has none. Only non-blank lines are counted, and a line is a duplicate
    if it equals an earlier one. Repeated words are those in a word trigram that occurs more than
    once. The base rule fails texts with fewer than 50 words or more than half repeated words.
    Results are computed per row and replace any existing columns with the same names.
    """
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    signals_df = annotate(docs, text, _compute_signals, SIGNAL_SCHEMA, keep)
    return signals_df.withColumn("base_failed", too_short | too_repetitive)


@dataclass(frozen=True)
class RiskControl:
    """Bounds the false rejection rate in every stratum by ``risk``, at the given ``confidence``.

    The guarantee covers documents that pass the base rule and follow the same distribution as the
    labelled ones. The labels must be a holdout set that was not used to design the ``rules``.
    """

    risk: float = 0.05
    confidence: float = 0.95
    rules: Sequence[QualityRule] = RULES
    levels: int = 32

    def broken_rules(self, level: Column) -> Column:
        """Return the names of the rules a row's signals violate at ``level`` (none at level 0)."""
        rule_names = []
        for rule in self.rules:
            threshold = rule.mild * F.pow(
                F.lit(rule.strict / rule.mild), level / self.levels
            )
            is_violated = (level > 0) & (F.try_divide(rule.count, rule.per) > threshold)
            rule_names.append(F.when(is_violated, rule.name))
        return F.array_compact(F.array(*rule_names))

    def certify(self, counts: pd.DataFrame, strata: int) -> pd.DataFrame:
        """Select the level with the fewest errors among those within a stratum's risk limit.

        Ties go to the least strict level.
        """
        by_level = counts.set_index("first_level")[["good", "bad"]]
        rejected = by_level.reindex(range(self.levels + 2), fill_value=0).cumsum()
        n_good, n_bad = rejected.iloc[-1]
        alpha = (1 - self.confidence) / strata
        bounds = (
            clopper_pearson_upper_bound(k, n_good, alpha)
            for k in rejected["good"].iloc[1:-1]
        )
        valid_bounds = [0.0, *takewhile(lambda bound: bound <= self.risk, bounds)]
        level = (rejected["good"] - rejected["bad"]).iloc[: len(valid_bounds)].idxmin()
        good_rejected, bad_rejected = rejected.iloc[level]
        stratum = counts["stratum"].iloc[0]
        return pd.DataFrame(
            [
                (
                    stratum,
                    level,
                    n_good,
                    good_rejected,
                    n_bad,
                    bad_rejected,
                    valid_bounds[level],
                )
            ]
        )


@dataclass(frozen=True)
class QualityFilter:
    """Filters documents using a calibrated strictness level per stratum.

    ``certificates`` holds each stratum's level and calibration statistics. A stratum with too few
    labels to certify any level uses only the base rule. Null is treated as its own stratum.
    """

    certificates: DataFrame
    control: RiskControl

    @classmethod
    def calibrate(
        cls,
        signals_df: DataFrame,
        labels_df: DataFrame,
        control: RiskControl = RiskControl(),
        stratum: str = "lang",
        id_col: str = "doc_id",
    ) -> Self:
        """Calibrate levels from :func:`measure` output and labels, where ``quality`` 1 means good.

        Null ids and labels are ignored. Each document counts once, as good if any label is good.
        """
        doc_id = column(id_col).alias("id")
        doc_labels = labels_df.where("quality IS NOT NULL").groupBy(doc_id)
        doc_labels = doc_labels.agg(F.some(F.col("quality") == 1).alias("good"))
        levels = F.sequence(F.lit(0), F.lit(control.levels))
        passed_levels = F.filter(
            levels, lambda level: F.size(control.broken_rules(level)) == 0
        )
        counts_df = materialize(
            signals_df.where("NOT base_failed")
            .select(
                doc_id,
                column(stratum).cast("string").alias("stratum"),
                F.size(passed_levels),
            )
            .toDF("id", "stratum", "first_level")
            .join(doc_labels, "id")
            .distinct()
            .groupBy("stratum", "first_level")
            .agg(
                F.count_if("good").alias("good"),
                F.count_if(~F.col("good")).alias("bad"),
            )
        )
        certify = partial(
            control.certify, strata=counts_df.select("stratum").distinct().count()
        )
        certificates_df = counts_df.groupBy("stratum").applyInPandas(
            lambda pdf: certify(pdf), CERTIFICATE_SCHEMA
        )
        return cls(materialize(certificates_df), control)

    def judge(self, signals_df: DataFrame, stratum: str = "lang") -> DataFrame:
        """Add ``kept``, ``broken_rules``, and the stratum's ``cutoff_level`` and ``risk_bound``."""
        certificates_df = broadcast_if_small(self.certificates).alias("chosen")
        nested_df = signals_df.select(F.struct("*").alias("row"))
        join_condition = (
            F.col("row")[stratum].cast("string").eqNullSafe(F.col("chosen.stratum"))
        )
        added_cols = {"kept", "broken_rules", "risk_bound", "cutoff_level"}
        passthrough_cols = [
            name for name in signals_df.columns if name.lower() not in added_cols
        ]
        joined_df = nested_df.join(certificates_df, join_condition, "left").select(
            *[F.col("row")[name].alias(name) for name in passthrough_cols],
            F.zeroifnull("chosen.level").alias("cutoff_level"),
            F.zeroifnull("chosen.risk_bound").alias("risk_bound"),
        )
        violations = self.control.broken_rules(F.col("cutoff_level"))
        is_kept = ~F.col("base_failed") & (F.size("broken_rules") == 0)
        return joined_df.withColumn("broken_rules", violations).withColumn(
            "kept", is_kept
        )

    def apply(
        self, docs: DataFrame, text: str = "text", stratum: str = "lang"
    ) -> DataFrame:
        """Return the rows that pass, unchanged. Signals are computed without a shuffle."""

        def evaluate_quality(df: DataFrame, text: str, stratum: str) -> DataFrame:
            return self.judge(measure(df, text), stratum)

        return filter_by_flag(docs, evaluate_quality, "kept", text, stratum)


def _compute_signals(texts: pa.Array) -> tuple:
    words = Words.of(texts)
    vocab_bytes, offsets = to_utf8_buffers(words.vocabulary)
    symbol_counts = np.diff(
        sizes_to_offsets(np.isin(vocab_bytes, list(SYMBOLS)))[offsets]
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    return (
        words.counts,
        words.totals(pc.utf8_length(words.vocabulary)),
        words.totals(pa.array(symbol_counts)),
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
        words.counts - words.totals(pc.match_substring_regex(words.vocabulary, r"\pL")),
        words.totals(pc.utf8_is_upper(words.vocabulary)),
    )


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    encoded = lines.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    non_blank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy()[codes]
        > 0
    )
    line_keys = (offsets_to_segment_ids(lines.offsets.to_numpy()) << 32 | codes)[
        non_blank
    ]
    return tuple(
        np.bincount(keys >> 32, minlength=len(texts))
        for keys in (line_keys, distinct(line_keys))
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, is_complete = words.windows(3)
    doc_indices = words.owners
    starts = np.flatnonzero(is_complete)
    keys = hashes[starts] ^ mix64(doc_indices[starts].view(np.uint64))
    order = keys.argsort()
    duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
    repeated_starts = starts[order[np.concatenate([duplicate_idx, duplicate_idx + 1])]]
    is_repeated = np.zeros(len(doc_indices), bool)
    for offset in range(3):
        is_repeated[repeated_starts + offset] = True
    return np.bincount(doc_indices[is_repeated], minlength=len(words.counts))
