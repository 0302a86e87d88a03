"""A suffix automaton of several word sequences, for finding where a text repeats them."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Sequence


class SuffixAutomaton:
    """All runs of words of the added items, and the items that hold each run of ``window`` words.

    Each state stands for runs that end at the same places of the items. Its
    longest run has ``length`` words; ``link`` leads to the state of the longest
    shorter run that also ends elsewhere. An item with fewer than ``window``
    words counts as one run, the whole item.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Sequence[int]]], window: int) -> None:
        self.window = window
        self.steps: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(item, words) for item, words in items if len(words)]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: For states whose longest run has a window's words or more: the state of its last window.
        self.last_window = [0] * len(self.link)
        #: The nearest state, from this one along its links, that stands for a whole short item.
        self.short = [0] * len(self.link)
        self.items_at: dict[int, set] = {}
        self.short_items: dict[int, dict[int, set]] = {}
        by_length = sorted(range(1, len(self.link)), key=self.length.__getitem__)
        for state in by_length:
            if self.length[state] >= window:
                above = self.link[state]
                self.last_window[state] = self.last_window[above] if self.length[above] >= window else state
        for item, words in items:
            state = 0
            for place, word in enumerate(words, 1):
                state = self.steps[state][word]
                if place >= window:
                    self.items_at.setdefault(self.last_window[state], set()).add(item)
            if len(words) < window:
                self.short_items.setdefault(state, {}).setdefault(len(words), set()).add(item)
        if self.short_items:
            for state in by_length:
                self.short[state] = state if state in self.short_items else self.short[self.link[state]]

    def _add(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` whose longest run is ``state``'s and this word."""
        target = self.steps[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        shorter = self._add(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = shorter
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = shorter
            state = self.link[state]
        return shorter

    def _extend(self, last: int, word: int) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def search(self, words: Sequence[int]) -> tuple[bytearray, set]:
        """A mark for each word inside a repeated window, and the items with such windows.

        After each word, the state stands for the longest run that ends here and
        occurs in an item.
        """
        marks, found, state, length = bytearray(len(words)), set(), 0, 0
        steps, window = self.steps, self.window
        for place, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = self.link[state]
                length = self.length[state]
            if word not in steps[state]:
                continue
            state, length = steps[state][word], length + 1
            if length >= window:
                marks[place - window:place] = b"\1" * window
                found |= self.items_at[self.last_window[state]]
            short = self.short[state]
            while short:
                for size, items in self.short_items[short].items():
                    if short != state or size <= length:
                        marks[place - size:place] = b"\1" * size
                        found |= items
                short = self.short[self.link[short]]
        return marks, found
