"""A word-level generalized suffix automaton (Blumer et al., 1985) for n-gram matching."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

ROOT_STATE = 0


class WindowMatch(NamedTuple):
    """A window found in the input. It ends a span of `matched` words shared with an item."""

    start: int
    end: int
    state: int
    matched: int


class SuffixAutomaton:
    """Accepts any contiguous word sequence from any item, using fewer than two states per word.

    A window is an n-gram of `window` words from an item, or the entire item if it is shorter. Each
    state represents at most one window, so the state id also identifies the window. `owners` maps
    that id to the items containing the window.
    """

    def __init__(
        self, items: Sequence[tuple[str | None, Sequence[bytes]]], window: int
    ) -> None:
        self.window = window
        self._next: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for _, words in items:
            state = ROOT_STATE
            for word in words:
                state = self._extend(state, word)
        self.owners: dict[int, set[str | None]] = defaultdict(set)
        for item_id, words in items:
            for state in self._window_states(words):
                self.owners[state].add(item_id)
        # Map each state to the nearest window state on its suffix link chain, or to the root.
        self._nearest = [ROOT_STATE] * len(self._next)
        for state in sorted(range(1, len(self._next)), key=self._longest.__getitem__):
            inherited = self._nearest[self._link[state]]
            self._nearest[state] = state if state in self.owners else inherited

    def longest_matches(self, words: Iterable[bytes]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match with any item ending at each word."""
        state, length = ROOT_STATE, 0
        for word in words:
            while state != ROOT_STATE and word not in self._next[state]:
                state = self._link[state]
                length = self._longest[state]
            if word in self._next[state]:
                state = self._next[state][word]
                length = length + 1
            yield state, length

    def occurrences(self, words: Iterable[bytes]) -> Iterator[WindowMatch]:
        """Yield every window found in `words`, ordered by exclusive end offset."""
        for end, (state, match_length) in enumerate(self.longest_matches(words), 1):
            while (state := self._nearest[state]) != ROOT_STATE:
                window_length = min(self._longest[state], self.window)
                if window_length <= match_length:
                    span_length = (
                        match_length if window_length == self.window else window_length
                    )
                    yield WindowMatch(end - window_length, end, state, span_length)
                state = self._link[state]

    def _window_states(self, words: Sequence[bytes]) -> Iterator[int]:
        state = ROOT_STATE
        for end, word in enumerate(words, 1):
            state = self._next[state][word]
            while self._longest[self._link[state]] >= self.window:
                state = self._link[state]
            if end >= min(self.window, len(words)):
                yield state

    def _extend(self, state: int, word: bytes) -> int:
        if word in self._next[state]:
            return self._exact_successor(state, word)
        new_state = self._add_state({}, ROOT_STATE, self._longest[state] + 1)
        while state >= ROOT_STATE and word not in self._next[state]:
            self._next[state][word] = new_state
            state = self._link[state]
        if state >= ROOT_STATE:
            self._link[new_state] = self._exact_successor(state, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the successor on `word`, cloning it unless its max length is `state`'s plus 1."""
        target = self._next[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = self._add_state(dict(self._next[target]), self._link[target], length)
        self._link[target] = clone
        while state >= ROOT_STATE and self._next[state].get(word) == target:
            self._next[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._next) - 1
