"""Optimal segmentation of a word into pieces from a SentencePiece vocabulary."""

from collections.abc import Mapping

import ahocorasick

# As in SentencePiece, an out-of-vocabulary character scores this much below the rarest piece.
_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 500_000


class PieceLattice:
    """Single-pass Viterbi segmentation of a word, driven by an Aho-Corasick automaton.

    At each position the automaton's output links give all pieces that end there, and each may
    improve the best score up to that position. This is sufficient for a unigram vocabulary. For
    BPE (``by_merges``) the scores rank merges, and a piece may follow another only if running BPE
    on their concatenation reproduces the same two pieces. Exactly one path meets that condition:
    the BPE segmentation of the whole word.
    """

    def __init__(self, scores: Mapping[str, float], by_merges: bool):
        self._scores, self._by_merges = scores, by_merges
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece), score))
        self._automaton.make_automaton()

    def cut(self, word: str) -> list[str]:
        """Segment ``word`` into pieces, returning each unmatched character as its own piece."""
        matches_by_end = [[] for _ in word]
        for position, match in (
            self._automaton.iter(word) if len(self._automaton) else ()
        ):
            matches_by_end[position].append(match)

        best_scores = [0.0]
        last_pieces = [""]
        pair_cache = self._verdicts
        for char, matches in zip(word, matches_by_end):
            matches.append((char, 1, self._scores.get(char, self._unknown_score)))
            max_score, best_piece = float("-inf"), char
            for piece, length, score in matches:
                if self._by_merges:
                    is_valid = pair_cache.get(pair := (last_pieces[-length], piece))
                    if not (self._stay_apart(pair) if is_valid is None else is_valid):
                        continue
                if best_scores[-length] + score > max_score:
                    max_score = best_scores[-length] + score
                    best_piece = piece
                    if self._by_merges:
                        break
            best_scores.append(max_score)
            last_pieces.append(best_piece)

        pieces, end = [], len(word)
        while end:
            pieces.append(last_pieces[end])
            end -= len(last_pieces[end])
        return pieces[::-1]

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE on the concatenated pair reproduces the pair, and cache the result."""
        get_score = self._scores.get
        no_merge = float("-inf")
        parts = list(pair[0] + pair[1])
        boundary = len(pair[0])
        while scores := [
            get_score(left + right, no_merge) for left, right in zip(parts, parts[1:])
        ]:
            idx = scores.index(max(scores))
            if scores[idx] == no_merge:
                break
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
            if idx + 1 == boundary:
                break
            boundary -= idx < boundary
        if len(self._verdicts) > _MAX_CACHED_PAIRS:
            self._verdicts.clear()
        self._verdicts[pair] = is_valid = parts == [piece for piece in pair if piece]
        return is_valid
