"""Regular expressions compiled to minimal deterministic automata over bytes.

The supported syntax is what secret rules need: literals, ``\\xHH`` and other
escaped characters, classes with ranges, groups, ``|``, ``?``, ``*``, ``+`` and
``{n}``, ``{n,}``, ``{n,m}``.  Text is matched as UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


class Parser:
    """Builds a tree of ``(bytes)``, ``("cat", parts)``, ``("alt", parts)`` and ``("rep", part, least, most)``."""

    def __init__(self, pattern: str, ignore_case: bool) -> None:
        self.rest = list(pattern)
        self.ignore_case = ignore_case

    def parse(self):
        options = [self._sequence()]
        while self.rest[:1] == ["|"]:
            self.rest.pop(0)
            options.append(self._sequence())
        return ("alt", options)

    def _sequence(self):
        parts = []
        while self.rest and self.rest[0] not in "|)":
            parts.append(self._repeated(self._atom()))
        return ("cat", parts)

    def _atom(self):
        char = self.rest.pop(0)
        if char == "(":
            inner = self.parse()
            self.rest.pop(0)
            return inner
        return self._bytes(self._class() if char == "[" else {self._escaped() if char == "\\" else char})

    def _escaped(self) -> str:
        char = self.rest.pop(0)
        return chr(int(self.rest.pop(0) + self.rest.pop(0), 16)) if char == "x" else char

    def _class(self) -> set[str]:
        found: set[str] = set()
        while (char := self.rest.pop(0)) != "]":
            char = self._escaped() if char == "\\" else char
            if self.rest[0] == "-" and self.rest[1] != "]":
                self.rest.pop(0)
                found |= {chr(c) for c in range(ord(char), ord(self.rest.pop(0)) + 1)}
            else:
                found.add(char)
        return found

    def _bytes(self, chars: set[str]) -> frozenset[int]:
        if self.ignore_case:
            chars = chars | {c.lower() for c in chars} | {c.upper() for c in chars}
        return frozenset(map(ord, chars))

    def _repeated(self, part):
        while self.rest and self.rest[0] in "?*+{":
            sign = self.rest.pop(0)
            least, most = {"?": (0, 1), "*": (0, None), "+": (1, None)}.get(sign, (0, 0))
            if sign == "{":
                end = self.rest.index("}")
                low, comma, high = "".join(self.rest[:end]).partition(",")
                del self.rest[: end + 1]
                least, most = int(low), int(high) if high else None if comma else int(low)
            part = ("rep", part, least, most)
        return part


@dataclass
class States:
    """A nondeterministic automaton; ``free`` edges take no byte."""

    free: list[list[int]] = field(default_factory=list)
    edges: list[list[tuple[frozenset[int], int]]] = field(default_factory=list)

    def new(self) -> int:
        self.free.append([])
        self.edges.append([])
        return len(self.free) - 1

    def add(self, part, start: int, backward: bool) -> int:
        """Add a tree after state ``start``; ``backward`` reads it from its end."""
        if isinstance(part, frozenset):
            end = self.new()
            self.edges[start].append((part, end))
            return end
        if part[0] == "cat":
            for x in reversed(part[1]) if backward else part[1]:
                start = self.add(x, start, backward)
            return start
        end = self.new()
        if part[0] == "alt":
            for x in part[1]:
                self.free[self.add(x, start, backward)].append(end)
            return end
        _, inner, least, most = part
        for _ in range(least):
            start = self.add(inner, start, backward)
        if most is None:
            loop = self.new()
            self.free[start].append(loop)
            self.free[self.add(inner, loop, backward)].append(loop)
            start = loop
        else:
            for _ in range(most - least):
                self.free[start].append(end)
                start = self.add(inner, start, backward)
        self.free[start].append(end)
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        todo, found = list(states), set(states)
        while todo:
            for x in self.free[todo.pop()]:
                if x not in found:
                    found.add(x)
                    todo.append(x)
        return frozenset(found)


@dataclass
class Automaton:
    """``step[state, byte]`` is the next state; ``accepts[state]`` has bit ``i`` set if rule ``i`` matches there."""

    step: np.ndarray
    accepts: np.ndarray
    start: int


def compile_rules(patterns: list[tuple[str, bool]], backward: bool, anywhere: bool) -> Automaton:
    """One automaton for all ``(pattern, ignore_case)``, by subset construction and minimisation.

    ``backward`` reads the input from its end; ``anywhere`` lets a match begin at every byte.
    """
    nfa = States()
    root = nfa.new()
    ends = {}
    for i, (pattern, ignore_case) in enumerate(patterns):
        start = nfa.new()
        nfa.free[root].append(start)
        ends[nfa.add(Parser(pattern, ignore_case).parse(), start, backward)] = 1 << i
    first = nfa.closure({root})
    number, order, rows = {first: 0}, [first], []
    for states in order:
        targets: list[set[int]] = [set() for _ in range(256)]
        for s in states:
            for accepted, to in nfa.edges[s]:
                for b in accepted:
                    targets[b].add(to)
        row, known = [], {}
        for to in map(frozenset, targets):
            if to not in known:
                closed = nfa.closure(to | first if anywhere else to)
                if closed not in number:
                    number[closed] = len(order)
                    order.append(closed)
                known[to] = number[closed]
            row.append(known[to])
        rows.append(row)
    step = np.array(rows)
    accepts = np.array([sum(ends.get(s, 0) for s in states) for states in order])
    return minimise(Automaton(step, accepts, 0))


def minimise(a: Automaton) -> Automaton:
    """Merge states that no input tells apart, by refining the partition until it is stable."""
    _, group = np.unique(a.accepts, return_inverse=True)
    while True:
        _, first, finer = np.unique(np.column_stack((group, group[a.step])), axis=0, return_index=True, return_inverse=True)
        if len(first) == group.max() + 1:
            return Automaton(finer[a.step[first]], a.accepts[first], int(finer[a.start]))
        group = finer.ravel()
