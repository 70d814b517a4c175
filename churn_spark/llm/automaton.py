"""A generalised suffix automaton over the word sequences of benchmark items (Blumer et al., 1985)."""

from array import array
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, chain


class _AutomatonBuilder:
    """Builds the automaton with the online algorithm, restarting from the root for each item."""

    def __init__(self):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.length) - 1

    def _exact_target(self, state: int, word: int) -> int:
        """Return the transition target for ``word`` from ``state``, cloning it if it also holds longer sequences."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._exact_target(state, word)
        new_state = self._new_state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, word)
        return new_state


def _flatten_to_csr(
    rows: Iterable[Iterable[tuple[int, int]]],
) -> tuple[array, array, array]:
    """Sort each row's pairs and flatten them into CSR arrays: row offsets, first elements and second elements."""
    sorted_rows = [sorted(row) for row in rows]
    columns = (
        array("Q", (pair[index] for pair in chain.from_iterable(sorted_rows)))
        for index in (0, 1)
    )
    return array("i", accumulate(map(len, sorted_rows), initial=0)), *columns


class SuffixAutomaton:
    """Matches any contiguous word sequence in the items and maps each window to the items containing it.

    A window is an n-gram of ``window_words`` words, or the whole item if it is shorter. Words are
    unsigned 64-bit integers. The automaton is stored in flat arrays, using under 100 bytes per word.
    """

    def __init__(self, items: Sequence[Sequence[int]], window_words: int):
        builder = _AutomatonBuilder()
        for item in items:
            state = 0
            for word in item:
                state = builder.extend(state, word)
        self._link = array("i", builder.link)
        self._length = array("i", builder.length)
        self._move_offsets, self._move_words, self._move_targets = _flatten_to_csr(
            row.items() for row in builder.moves
        )

        windows_by_state = defaultdict(set)
        states = range(len(self._link))
        for item_index, item in enumerate(items):
            window_size = min(len(item), window_words)
            for state in self._window_states(item, window_size):
                windows_by_state[state].add((window_size, item_index))
        self._window_offsets, self._window_sizes, self._window_items = _flatten_to_csr(
            windows_by_state.get(s, ()) for s in states
        )
        # For each state, the nearest state on its suffix-link path (including itself) where a window ends.
        self._nearest = array("i", [0]) * len(states)
        for state in sorted(states[1:], key=self._length.__getitem__):
            self._nearest[state] = (
                state if state in windows_by_state else self._nearest[self._link[state]]
            )

    def _move(self, state: int, word: int) -> int:
        """Return the next state, or the root if there is no transition for ``word``."""
        end = self._move_offsets[state + 1]
        index = bisect_left(self._move_words, word, self._move_offsets[state], end)
        return (
            self._move_targets[index]
            if index < end and self._move_words[index] == word
            else 0
        )

    def _window_states(self, item: Sequence[int], window_size: int) -> Iterator[int]:
        state = 0
        for prefix_length, word in enumerate(item, 1):
            state = self._move(state, word)
            while self._length[self._link[state]] >= window_size:
                state = self._link[state]
            if prefix_length >= window_size:
                yield state

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, yield the state and length of the longest match with any item that ends at that word."""
        state = match_length = 0
        for word in words:
            while not (target := self._move(state, word)) and state:
                state = self._link[state]
                match_length = self._length[state]
            state = target
            match_length = match_length + 1 if target else 0
            yield state, match_length

    def windows(self, state: int, match_length: int) -> Iterator[tuple[int, range]]:
        """Yield ``(size, entry_range)`` for windows that are suffixes of a match, longest first. See ``items``."""
        state = self._nearest[state]
        while state:
            start = self._window_offsets[state]
            end = bisect_left(
                self._window_sizes,
                match_length + 1,
                start,
                self._window_offsets[state + 1],
            )
            if end > start:
                yield self._window_sizes[end - 1], range(start, end)
            state = self._nearest[self._link[state]]

    def items(self, entry_ranges: Iterable[range]) -> set[int]:
        """Resolve the entry ranges yielded by ``windows`` to the indices of the items containing those windows."""
        return {
            self._window_items[entry]
            for entry_range in entry_ranges
            for entry in entry_range
        }
