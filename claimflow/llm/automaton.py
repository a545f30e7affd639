"""A suffix automaton: accepts every run of symbols of every sequence added, and follows the longest run in a stream."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """State 0 is the empty run. ``length`` is that of a state's longest run; ``link`` leads to its next shorter runs."""

    def __init__(self) -> None:
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]

    def add(self, symbols: Iterable[int]) -> None:
        last = 0
        for symbol in symbols:
            last = self._extend(last, symbol)

    def step(self, state: int, length: int, symbol: int) -> tuple[int, int]:
        """The state and length of the longest known run that ends with ``symbol``, after that of ``state``."""
        while state and symbol not in self.next[state]:
            state = self.link[state]
            length = self.length[state]
        state = self.next[state].get(symbol, 0)
        return state, length + 1 if state else 0

    def suffix(self, state: int, length: int) -> int:
        """The state of the last ``length`` symbols of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _extend(self, last: int, symbol: int) -> int:
        known = self.next[last].get(symbol)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, symbol, known)
        state = self._new({}, self.length[last] + 1, 0)
        while last != -1 and symbol not in self.next[last]:
            self.next[last][symbol] = state
            last = self.link[last]
        if last != -1:
            target = self.next[last][symbol]
            self.link[state] = target if self.length[target] == self.length[last] + 1 else self._split(last, symbol, target)
        return state

    def _split(self, last: int, symbol: int, target: int) -> int:
        """Parts the runs of ``target`` that follow ``last`` from its longer ones."""
        copy = self._new(dict(self.next[target]), self.length[last] + 1, self.link[target])
        self.link[target] = copy
        while last != -1 and self.next[last].get(symbol) == target:
            self.next[last][symbol] = copy
            last = self.link[last]
        return copy

    def _new(self, after: dict[int, int], length: int, link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1
