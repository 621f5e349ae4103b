"""Byte-pair encoding by dynamic programming, without applying merges to the text.

A sequence of pieces is the encoding of its text if and only if every adjacent pair is *compatible*:
encoding their concatenation yields those same two pieces. It follows that the encoding of any prefix
is the encoding of a shorter prefix plus one uniquely determined last piece. A single pass therefore
fills a table of last pieces, and the encoding is recovered by backtracking from the end. See Berglund
and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

import math
from itertools import pairwise

import ahocorasick

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 500_000


class PrefixTable:
    """Splits texts into the pieces in ``scores``. The highest score merges first, and ties go to the leftmost pair."""

    def __init__(self, scores: dict[str, float]):
        self._scores = scores
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._verdicts: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            if len(piece) > 1:
                self._automaton.add_word(piece, (piece, len(piece)))
        self._automaton.make_automaton()

    def split(self, text: str) -> list[str]:
        """Split ``text`` into pieces. An unmerged character becomes its own piece, even if it is out of vocabulary."""
        pair_cache = self._verdicts
        # last_piece[i] is the last piece of text[: i + 1]: a single character unless a longer match is compatible.
        # The trailing sentinel makes last_piece[-1] represent the empty prefix.
        last_piece = [*text, ""]
        resolved_end = -1
        for end, (piece, length) in (
            self._automaton.iter(text) if len(self._automaton) else ()
        ):
            if end != resolved_end:
                pair = last_piece[end - length], piece
                is_compatible = pair_cache.get(pair)
                if is_compatible is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[pair] = self._compatible(*pair)
                if is_compatible:
                    last_piece[end], resolved_end = piece, end
        pieces, end = [], len(text) - 1
        while end >= 0:
            pieces.append(last_piece[end])
            end -= len(last_piece[end])
        return pieces[::-1]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in priority order and check that no merge across their boundary comes first."""
        right_history = self._history(right)
        is_reachable = right_history[-1][1] == right
        if not left or not is_reachable:
            return is_reachable
        left_history = self._history(left)
        i = j = 0
        while True:
            (left_score, _, left_edge), (right_score, right_edge, _) = (
                left_history[i],
                right_history[j],
            )
            boundary_score = self._scores.get(left_edge + right_edge, _NO_MERGE_SCORE)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == _NO_MERGE_SCORE:
                return True
            if left_score >= right_score:
                i += 1
            else:
                j += 1

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each state in the merge history of ``piece``."""
        if piece not in self._histories:
            symbols, states = list(piece), []
            while True:
                scores = [
                    self._scores.get(a + b, _NO_MERGE_SCORE)
                    for a, b in pairwise(symbols)
                ]
                best_score = max(scores, default=_NO_MERGE_SCORE)
                states.append((best_score, symbols[0], symbols[-1]))
                if best_score == _NO_MERGE_SCORE:
                    break
                index = scores.index(best_score)
                symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
            self._histories[piece] = states
        return self._histories[piece]
