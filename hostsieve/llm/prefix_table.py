"""Single-pass byte-pair encoding (BPE) that avoids applying merges to the input text.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding their concatenation returns the same two tokens. The encoding of a text
therefore extends the encoding of the prefix before its last token, and exactly one of the tokens
ending at a position is compatible with the last token of the preceding prefix. An Aho-Corasick
automaton finds the candidates at each position, a dynamic programming table stores the last token
of every prefix, and the ids are recovered by backtracking.

See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from collections import deque
from collections.abc import Mapping
from math import inf

# The token pair compatibility cache is cleared when it reaches this many entries.
_PAIR_CACHE_SIZE = 1 << 18

# One merge step: (first symbol before the merge, last symbol before the merge, merge score).
Stage = tuple[str, str, float]


class PrefixTable:
    """Encoder equivalent to standard BPE: highest-scoring pair first, leftmost on ties."""

    def __init__(self, ids: Mapping[str, int], scores: Mapping[str, float]):
        self._scores = dict(scores)
        self._n_ids = max(ids.values()) + 1
        self._verdicts: dict[int, bool] = {}
        # Skip unreachable tokens: a token whose own text does not merge into it is never emitted.
        self._stages = {
            ids[text]: stages for text in ids if (stages := self._merge(text))
        }
        self._build_automaton(
            {text: id_ for text, id_ in ids.items() if id_ in self._stages}
        )

    def encode(self, text: str) -> list[int]:
        """Encode `text` as token ids. Every character must itself be in the vocabulary."""
        last_tokens = self._last_tokens(text)
        ids = []
        end = len(text)
        while end:
            token, length = last_tokens[end]
            ids.append(token)
            end -= length
        return ids[::-1]

    def compatible(self, left: int, right: int) -> bool:
        """Replay both tokens' merges and check that no merge across their boundary takes priority."""
        left_stages = iter(self._stages[left])
        right_stages = iter(self._stages[right])
        (_, left_symbol, left_score), (right_symbol, _, right_score) = next(
            left_stages
        ), next(right_stages)
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if right_score > left_score:
                right_symbol, _, right_score = next(right_stages)
            elif left_score > -inf:
                _, left_symbol, left_score = next(left_stages)
            else:
                return True

    def _last_tokens(self, text: str) -> list[tuple[int, int]]:
        """Return the (id, length) of the last token of every prefix, indexed by prefix length."""
        transitions = self._moves
        failure_links = self._fallbacks
        outputs = self._endings
        pair_cache, n_ids = self._verdicts, self._n_ids
        table, state = [(0, 0)], 0
        for end, char in enumerate(text, 1):
            while state and char not in transitions[state]:
                state = failure_links[state]
            state = transitions[state][char]
            for candidate in outputs[state]:
                token, length = candidate
                if length == end or length == 1:
                    break
                prev_token = table[end - length][0]
                is_compatible = pair_cache.get(prev_token * n_ids + token)
                if is_compatible is None:
                    if len(pair_cache) >= _PAIR_CACHE_SIZE:
                        pair_cache.clear()
                    is_compatible = pair_cache[prev_token * n_ids + token] = (
                        self.compatible(prev_token, token)
                    )
                if is_compatible:
                    break
            table.append(candidate)
        return table

    def _merge(self, text: str) -> tuple[Stage, ...]:
        """Return the merge steps for `text`, ending with the full token, or () if unreachable."""
        symbols, stages = list(text), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(a + b, -inf) for a, b in zip(symbols, symbols[1:])
            ]
            best_idx = scores.index(max(scores))
            if scores[best_idx] == -inf:
                return ()
            stages.append((symbols[0], symbols[-1], scores[best_idx]))
            symbols[best_idx : best_idx + 2] = [
                symbols[best_idx] + symbols[best_idx + 1]
            ]
        return (*stages, (text, text, -inf))

    def _build_automaton(self, ids: Mapping[str, int]) -> None:
        """Build the Aho-Corasick automaton. Each state outputs its matching tokens, longest first."""
        transitions, outputs = [{}], [()]
        for text, token in ids.items():
            state = 0
            for char in text:
                if char not in transitions[state]:
                    transitions[state][char] = len(transitions)
                    transitions.append({})
                    outputs.append(())
                state = transitions[state][char]
            outputs[state] = ((token, len(text)),)
        failure_links = [0] * len(transitions)
        queue = deque(transitions[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in transitions[parent].items():
                suffix_state = failure_links[parent]
                while suffix_state and char not in transitions[suffix_state]:
                    suffix_state = failure_links[suffix_state]
                failure_links[state] = transitions[suffix_state].get(char, 0)
                outputs[state] += outputs[failure_links[state]]
                queue.append(state)
        self._moves, self._fallbacks, self._endings = (
            transitions,
            failure_links,
            outputs,
        )
