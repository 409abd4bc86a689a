"""A generalized suffix automaton over sequences of word ids.

It accepts every substring of every item, in space linear in the items' total length (Blumer et al.,
"The smallest automaton recognizing the subwords of a text", 1985).
"""

from array import array
from bisect import bisect_left
from collections.abc import Buffer, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate

_ROOT = 0


class SuffixAutomaton:
    """Finds the longest substring of any item that ends at each position in a stream of words.

    The *windows* of item ``i`` are its runs of ``window_sizes[i]`` consecutive words. Windows are
    indexed by state, so a match that reaches an item's window size identifies the item without a
    second search. All data is stored in flat arrays, at about 60 bytes per indexed word.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        transitions, links, lengths = _build_automaton(items)
        self._links = array("i", links)
        self._lengths = array("i", lengths)
        self._first_move = array("i", accumulate(map(len, transitions), initial=0))
        self._words = array(
            "i", (word for edges in transitions for word in sorted(edges))
        )
        self._targets = array(
            "i", (edges[word] for edges in transitions for word in sorted(edges))
        )
        del transitions
        self._note_windows(items, window_sizes)

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, Buffer]) -> "SuffixAutomaton":
        """Restore an automaton from its :meth:`arrays`, given as buffers of 32-bit integers."""
        automaton = cls.__new__(cls)
        for name, values in arrays.items():
            setattr(automaton, f"_{name}", array("i", bytes(values)))
        return automaton

    def arrays(self) -> dict[str, array]:
        """Return the automaton's backing arrays, keyed by name."""
        return {name.removeprefix("_"): values for name, values in vars(self).items()}

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest substring match ending at each word."""
        edge_offsets = self._first_move
        labels = self._words
        targets = self._targets
        state, length = _ROOT, 0
        for word in words:
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(labels, word, edge_offsets[state], end)
                if edge < end and labels[edge] == word:
                    state, length = targets[edge], length + 1
                    break
                if state == _ROOT:
                    break
                state = self._links[state]
                length = self._lengths[state]
            yield state, length

    def windows(self, state: int, length: int) -> Iterator[tuple[int, int]]:
        """Yield the index and length of each distinct window that is a suffix of the match."""
        state = self._noted[state]
        while state != _ROOT:
            for window in range(
                self._first_window[state], self._first_window[state + 1]
            ):
                if self._window_lengths[window] <= length:
                    yield window, self._window_lengths[window]
            state = self._noted[self._links[state]]

    def items_with(self, window: int) -> Sequence[int]:
        """Return the indices of the items that have this window."""
        return self._items[self._first_item[window] : self._first_item[window + 1]]

    def _note_windows(
        self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]
    ) -> None:
        items_by_window: dict[tuple[int, int], list[int]] = {}
        for item_index, (words, window_size) in enumerate(zip(items, window_sizes)):
            for state in set(self._window_states(words, window_size)):
                items_by_window.setdefault((state, window_size), []).append(item_index)
        windows = sorted(items_by_window)
        n_windows = [0] * len(self._links)
        for state, _ in windows:
            n_windows[state] += 1
        self._first_window = array("i", accumulate(n_windows, initial=0))
        self._window_lengths = array("i", (window_size for _, window_size in windows))
        self._first_item = array(
            "i", accumulate((len(items_by_window[key]) for key in windows), initial=0)
        )
        self._items = array(
            "i", (item_index for key in windows for item_index in items_by_window[key])
        )
        # For each state, store the nearest state along its suffix links that has a window.
        self._noted = array("i", [_ROOT]) * len(self._links)
        for state in sorted(range(1, len(self._links)), key=self._lengths.__getitem__):
            self._noted[state] = (
                state if n_windows[state] else self._noted[self._links[state]]
            )

    def _window_states(self, words: Sequence[int], window_size: int) -> Iterator[int]:
        state = _ROOT
        for n_read, word in enumerate(words, 1):
            edge_bounds = self._first_move[state], self._first_move[state + 1]
            state = self._targets[bisect_left(self._words, word, *edge_bounds)]
            while self._lengths[self._links[state]] >= window_size:
                state = self._links[state]
            if n_read >= window_size:
                yield state


def _build_automaton(
    items: Iterable[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return the transitions, suffix link and longest substring length of every state."""
    transitions, links, lengths = [{}], [-1], [0]

    def add_state(edges: dict[int, int], link: int, length: int) -> int:
        transitions.append(edges)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(source: int, word: int) -> int:
        """Return a transition's target state, cloning it if it also represents longer substrings."""
        target = transitions[source][word]
        if lengths[target] == lengths[source] + 1:
            return target
        links[target] = add_state(
            dict(transitions[target]), links[target], lengths[source] + 1
        )
        while source >= 0 and transitions[source].get(word) == target:
            transitions[source][word] = links[target]
            source = links[source]
        return links[target]

    for words in items:
        last = _ROOT
        for word in words:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            source, last = last, add_state({}, _ROOT, lengths[last] + 1)
            while source >= 0 and word not in transitions[source]:
                transitions[source][word] = last
                source = links[source]
            if source >= 0:
                links[last] = get_or_clone_target(source, word)
    return transitions, links, lengths
