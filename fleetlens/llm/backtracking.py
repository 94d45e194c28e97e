"""Byte-pair encoding (BPE) by backtracking, without applying merges to the full text.

A token sequence is the BPE encoding if and only if each adjacent pair is compatible: encoding the pair's concatenated
text yields the same two tokens. This allows a left-to-right search that picks the longest token compatible with the
previous one and backtracks if there is none. Each prefix has a unique encoding, so failed positions are never retried.
"""

from collections.abc import Mapping
from itertools import pairwise

import ahocorasick


class BacktrackingEncoder:
    """BPE encoder for vocabularies that merge the highest-scoring adjacent pair first, taking the leftmost on ties."""

    def __init__(
        self, scores: Mapping[str, float], max_cached_pairs: int = 300_000
    ) -> None:
        self._scores = scores
        self._room = max_cached_pairs
        # Exclude vocabulary entries that are unreachable through merges.
        tokens = {piece for piece in scores if self.merge(piece) == [piece]} | {
            piece[0] for piece in scores
        }
        # Each candidate is (token, length, compatibility cache keyed by previous token).
        candidates = {token: (token, len(token), {None: True}) for token in tokens}
        self._singles = {
            token: (candidate,)
            for token, candidate in candidates.items()
            if len(token) == 1
        }
        # Matches ending at a character in the reversed text are the tokens starting there in the original.
        self._automaton = ahocorasick.Automaton()
        for token in tokens - self._singles.keys() or tokens:
            prefixes = (token[:size] for size in range(len(token), 0, -1))
            self._automaton.add_word(
                token[::-1],
                tuple(
                    candidates[prefix] for prefix in prefixes if prefix in candidates
                ),
            )
        self._automaton.make_automaton()

    def encode(self, text: str) -> list[str]:
        """Encode text into the same tokens as ``merge``. Each out-of-vocabulary character becomes its own token."""
        # The automaton yields the longest match at each position first. Reverse so that the dict keeps that match.
        longest_matches = dict([*self._automaton.iter(text[::-1])][::-1])
        # Positions are measured as the number of characters remaining.
        remaining = len(text)
        failed_bitset = bytearray(remaining // 8 + 1)
        tokens = [None]
        while remaining:
            candidates = (
                longest_matches.get(remaining - 1)
                or self._singles.get(text[-remaining])
                or [(text[-remaining], 1, {None: True})]
            )
            for token, size, pair_cache in candidates:
                is_compatible = pair_cache.get(tokens[-1])
                if is_compatible is None:
                    is_compatible = self._merges_back(tokens[-1], token, pair_cache)
                if (
                    is_compatible
                    and not failed_bitset[(remaining - size) >> 3]
                    >> ((remaining - size) & 7)
                    & 1
                ):
                    tokens.append(token)
                    remaining -= size
                    break
            else:
                failed_bitset[remaining >> 3] |= 1 << (remaining & 7)
                remaining += len(tokens.pop())
        return tokens[1:]

    def merge(self, text: str) -> list[str]:
        """Tokenize a short text by applying BPE merges directly."""
        scores, parts = self._scores, list(text)
        while True:
            best_index, best_score = None, float("-inf")
            for index, (left, right) in enumerate(pairwise(parts)):
                score = scores.get(left + right)
                if score is not None and score > best_score:
                    best_index, best_score = index, score
            if best_index is None:
                return parts
            parts[best_index] += parts.pop(best_index + 1)

    def _merges_back(
        self, first: str, second: str, pair_cache: dict[str | None, bool]
    ) -> bool:
        is_compatible = self.merge(first + second) == [first, second]
        if self._room:
            self._room -= 1
            pair_cache[first] = is_compatible
        return is_compatible
