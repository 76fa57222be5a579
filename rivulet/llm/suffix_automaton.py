"""A suffix automaton over one or more strings: which pieces occur in them, found in linear time."""

from __future__ import annotations

import sys
from array import array
from itertools import accumulate, chain


class SuffixAutomaton:
    """The smallest automaton accepting every substring of the added strings.

    Transitions live in one dict per state.  ``lengths`` holds the longest substring of a
    state and ``links`` the state of its longest proper suffix that ends elsewhere too.
    """

    def __init__(self, strings=()):
        self.steps: list[dict[str, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        for string in strings:
            self.add(string)

    def add(self, string: str) -> None:
        last = 0
        for symbol in string:
            last = self._extend(last, symbol)

    def _state(self, length: int, steps: dict[str, int], link: int) -> int:
        self.lengths.append(length)
        self.steps.append(steps)
        self.links.append(link)
        return len(self.links) - 1

    def _split(self, parent: int, symbol: str, child: int) -> int:
        """Give the substrings of ``child`` that end a ``parent`` substring a state of their own."""
        copy = self._state(self.lengths[parent] + 1, dict(self.steps[child]), self.links[child])
        self.links[child] = copy
        while parent != -1 and self.steps[parent].get(symbol) == child:
            self.steps[parent][symbol] = copy
            parent = self.links[parent]
        return copy

    def _extend(self, last: int, symbol: str) -> int:
        known = self.steps[last].get(symbol)
        if known is not None:  # the string so far is already a substring
            return known if self.lengths[known] == self.lengths[last] + 1 else self._split(last, symbol, known)
        state = self._state(self.lengths[last] + 1, {}, 0)
        at = last
        while at != -1 and symbol not in self.steps[at]:
            self.steps[at][symbol] = state
            at = self.links[at]
        if at != -1:
            child = self.steps[at][symbol]
            exact = self.lengths[child] == self.lengths[at] + 1
            self.links[state] = child if exact else self._split(at, symbol, child)
        return state

    def linked(self) -> dict[str, dict]:
        """The start state, every transition leading straight to the next state's own transitions."""
        states = [{} for _ in self.steps]
        for state, steps in zip(states, self.steps):
            state.update((symbol, states[following]) for symbol, following in steps.items())
        return states[0]


class PackedAutomaton:
    """A finished suffix automaton in flat arrays, a small part of its size in memory."""

    def __init__(self, automaton: SuffixAutomaton):
        self.links, self.lengths = array("i", automaton.links), array("i", automaton.lengths)
        self._symbols = [sys.intern("".join(steps)) for steps in automaton.steps]
        self._begin = array("i", accumulate(map(len, automaton.steps), initial=0))
        self._following = array("i", chain.from_iterable(steps.values() for steps in automaton.steps))

    def step(self, state: int, symbol: str) -> int:
        """The state that ``symbol`` leads to, -1 if there is none."""
        at = self._symbols[state].find(symbol)
        return self._following[self._begin[state] + at] if at >= 0 else -1


def count_phrases(start: dict[str, dict], text: str) -> int:
    """Pieces needed to spell ``text``, each the longest match with a substring of a linked automaton.

    A character that occurs nowhere is a piece of its own.
    """
    ended: dict[str, dict] = {}
    count, state = 0, ended
    for symbol in text:
        if symbol in state:
            state = state[symbol]
        else:  # the piece so far is as long as it gets
            count += 1
            state = start.get(symbol, ended)
    return count
