"""Detect licence texts and notices in documents using the Dice coefficient of word bigrams."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.batches import annotate, sizes_to_offsets, offsets_to_segment_ids
from starsift.llm.license_templates import TEMPLATES
from starsift.llm.sentences import Sentences
from starsift.llm.words import Words, distinct
from starsift.models.sharing import ScopedBroadcast

MATCHES_SCHEMA = (
    "matches array<struct<license: string, dice: double, start: long, end: long>>"
)

# Maps spelling variants to their canonical form.
SPELLING_VARIANTS = {"licence": "license", "https": "http"}


class PassageMatch(NamedTuple):
    """A span of words that matches a template. Better matches sort first."""

    rank: tuple[float, int, int]
    first: int
    end: int
    license: str
    dice: float


class LicenseScanner:
    """Matches text passages against ``templates``, given as (licence id, text) pairs.

    Both are NFKC-normalised, lowercased and split on non-alphanumeric characters. A passage starts
    and ends at a template bigram or at the boundary of the sentence containing it. It matches if
    the Dice coefficient of the bigram sets, ``2 |P & T| / (|P| + |T|)``, is at least ``threshold``.
    This requires the set sizes to be within a factor of ``(2 - threshold) / threshold``, so
    templates outside that range are skipped.

    A passage that starts or ends mid-sentence must also identify the licence unambiguously: "this
    work is licensed under the" covers most of several notices but names no licence.
    """

    def __init__(
        self, templates: Iterable[tuple[str, str]] = TEMPLATES, threshold: float = 0.8
    ):
        license_ids, template_texts = zip(*templates, strict=True)
        words = _normalized_words(pa.array(template_texts, pa.string()))
        hashes, is_complete = words.windows(2)
        bounds = zip(words.offsets, words.offsets[1:])
        bigram_sets = [
            frozenset(hashes[a:b][is_complete[a:b]].tolist()) for a, b in bounds
        ]
        if not (0 < threshold <= 1 and all(bigram_sets)):
            raise ValueError(
                "need a threshold in (0, 1] and templates of two words or more"
            )
        self._templates = sorted(
            zip(bigram_sets, license_ids), key=lambda template: len(template[0])
        )
        self._sizes = [len(bigrams) for bigrams, _ in self._templates]
        self._threshold = threshold
        self._ratio = threshold / (2 - threshold) - 1e-9

        postings = sorted(
            (b, t) for t, (bigrams, _) in enumerate(self._templates) for b in bigrams
        )
        bigrams = np.array([bigram for bigram, _ in postings], np.uint64)
        self._bigrams, counts = np.unique(bigrams, return_counts=True)
        self._holders = pa.ListArray.from_arrays(
            sizes_to_offsets(counts), [t for _, t in postings]
        )

    def scan(
        self, docs_df: DataFrame, text: str = "text", keep: Sequence[str] | None = None
    ) -> DataFrame:
        """Return ``keep`` columns (default: all), ``matches`` and the top match's ``license, dice``.

        Matches are in document order, with zero-based code point offsets. When two overlap, the one
        with the higher Dice coefficient is kept; ties are broken by larger template, longer
        passage, earlier passage, then licence id. Texts with no matches, including null and empty
        texts, get a null ``license`` and a ``dice`` of 0. Rows are scanned independently, and
        existing output columns are overwritten. Mid-sentence offsets fall on whitespace boundaries.
        """
        broadcast_scanner = ScopedBroadcast(docs_df.sparkSession, self)
        scanned_df = annotate(
            docs_df,
            text,
            lambda texts: [broadcast_scanner.value._matches(texts)],
            MATCHES_SCHEMA,
            keep,
        )
        max_dice = F.array_max("matches.dice")
        best_match = F.get(
            "matches", F.array_position("matches.dice", max_dice).cast("int") - 1
        )
        return scanned_df.withColumns(
            {"license": best_match["license"], "dice": F.zeroifnull(max_dice)}
        )

    def _matches(self, texts: pa.Array) -> list[list[tuple]]:
        sentences = Sentences.of(texts)
        tokens = sentences.by_word()
        words = _normalized_words(tokens.texts())
        doc_words = Words(words.vocabulary, words.codes, words.offsets[tokens.offsets])
        hashes, is_complete = doc_words.windows(2)
        bigram_ids = (
            pc.index_in(hashes, pa.array(self._bigrams)).fill_null(-1).to_numpy()
        )
        hit_positions = np.flatnonzero(is_complete & (bigram_ids >= 0))
        sentence_token_offsets = np.searchsorted(
            tokens.ink_starts, sentences.ink_starts
        )
        sentence_word_offsets = words.offsets[sentence_token_offsets]
        hit_rows = doc_words.owners[hit_positions]
        word_to_token = words.owners
        word_to_sentence = offsets_to_segment_ids(sentence_word_offsets)

        matches = [[] for _ in range(len(texts))]
        for row, template_ids in self._plausible(hit_rows, bigram_ids[hit_positions]):
            positions = hit_positions[
                np.searchsorted(hit_rows, row) : np.searchsorted(
                    hit_rows, row, side="right"
                )
            ]
            sentence_bounds = sentence_word_offsets[
                [word_to_sentence[positions], word_to_sentence[positions + 1] + 1]
            ]
            hits = list(
                zip(
                    hashes[positions].tolist(),
                    positions.tolist(),
                    *sentence_bounds.tolist(),
                )
            )
            # The cap counts duplicate bigrams too, keeping the search linear when a notice repeats.
            max_length = 2 * self._sizes[template_ids[-1]] / self._ratio
            passages = (
                p
                for t in template_ids
                for p in self._passages(t, hits, hashes, max_length)
            )
            for passage in _remove_overlaps(passages):
                first_sentence = word_to_sentence[passage.first]
                end_sentence = word_to_sentence[passage.end - 1] + 1
                first = word_to_token[passage.first]
                end = word_to_token[passage.end - 1] + 1
                first = (
                    sentence_token_offsets[first_sentence]
                    if sentence_word_offsets[first_sentence] == passage.first
                    else first
                )
                end = (
                    sentence_token_offsets[end_sentence]
                    if sentence_word_offsets[end_sentence] == passage.end
                    else end
                )
                start, end = tokens.code_point_bounds(row, first, end)
                matches[row].append((passage.license, passage.dice, start, end))
        return matches

    def _plausible(
        self, hit_rows: np.ndarray, bigram_ids: np.ndarray
    ) -> Iterator[tuple[int, list]]:
        """Return each row's candidate templates: those sharing enough bigrams with the full text."""
        hit_rows, bigram_ids = np.divmod(distinct(hit_rows << 32 | bigram_ids), 1 << 32)
        postings = self._holders.take(bigram_ids)
        keys = (
            hit_rows[offsets_to_segment_ids(postings.offsets.to_numpy())] << 32
            | postings.flatten().to_numpy()
        )
        keys, overlaps = np.unique(keys, return_counts=True)
        rows, template_ids = np.divmod(keys, 1 << 32)
        is_candidate = overlaps >= self._ratio * np.array(self._sizes)[template_ids]
        rows, starts = np.unique(rows[is_candidate], return_index=True)
        return zip(
            rows.tolist(),
            map(np.ndarray.tolist, np.split(template_ids[is_candidate], starts[1:])),
        )

    def _passages(
        self, template_id: int, hits: list[tuple], hashes: np.ndarray, max_length: float
    ) -> Iterator[PassageMatch]:
        """Yield one template's matches. Hits are (bigram, position, sentence start, sentence end)."""
        template, license_id = self._templates[template_id]
        _, positions, sentence_starts, sentence_ends = map(
            set, zip(*(hit for hit in hits if hit[0] in template))
        )
        ends = sorted(sentence_ends | {position + 2 for position in positions})
        for start in sentence_starts | positions:
            bigrams = set()
            shared_bigrams = set()
            cursor = start
            min_end_idx = bisect_right(ends, start + len(template) * self._ratio)
            for end in map(ends.__getitem__, range(min_end_idx, len(ends))):
                if end - start > max_length or len(bigrams) * self._ratio > len(
                    template
                ):
                    break
                new_bigrams = hashes[cursor : end - 1].tolist()
                cursor = end - 1
                bigrams.update(new_bigrams)
                shared_bigrams.update(template.intersection(new_bigrams))
                dice = 2 * len(shared_bigrams) / (len(template) + len(bigrams))
                if dice >= self._threshold and (
                    (start in sentence_starts and end in sentence_ends)
                    or self._identifies(template_id, shared_bigrams)
                ):
                    yield PassageMatch(
                        (-dice, -len(template), start - end),
                        start,
                        end,
                        license_id,
                        dice,
                    )

    def _identifies(self, template_id: int, shared_bigrams: set) -> bool:
        """Return whether the bigram set covers the whole template or is unique to its licence."""
        template, license_id = self._templates[template_id]
        other_templates = (
            bigrams for bigrams, other_id in self._templates if other_id != license_id
        )
        return len(shared_bigrams) == len(template) or not any(
            map(shared_bigrams.issubset, other_templates)
        )


def _normalized_words(texts: pa.Array) -> Words:
    """Split texts into normalised words, processing each vocabulary entry only once."""
    raw_words = Words.of(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(raw_words.vocabulary, "NFKC"))
    for variant, canonical in SPELLING_VARIANTS.items():
        normalized = pc.replace_substring(normalized, variant, canonical)
    parts = Words.of(pc.replace_substring_regex(normalized, r"[^\pL\pM\pN]+", " "))
    codes = pa.LargeListArray.from_arrays(parts.offsets, parts.codes).take(
        raw_words.codes
    )
    offsets = codes.offsets.to_numpy()[raw_words.offsets]
    return Words(parts.vocabulary, codes.flatten().to_numpy(), offsets)


def _remove_overlaps(passages: Iterable[PassageMatch]) -> list[PassageMatch]:
    selected, covered_positions = [], set()
    for passage in sorted(passages):
        if covered_positions.isdisjoint(span := range(passage.first, passage.end)):
            covered_positions.update(span)
            selected.append(passage)
    return sorted(selected, key=lambda passage: passage.first)
