"""Finding secrets in whole texts with one combined automaton.

All rules are compiled into a single automaton that reads a text once, from its
end, and marks every byte where a match of some rule begins.  From the leftmost
mark on, the rule's own automaton gives the longest match, and the search goes
on behind it.  A match that fails its rule's length test is dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from chainlake.llm.automaton import compile_rules
from chainlake.llm.batches import Batches, slices


def _value_length(match: bytes) -> int:
    """The length of what is assigned: behind the first ``:`` or ``=``, spaces and one quote."""
    value = match[min(i for i in (match.find(b":"), match.find(b"=")) if i >= 0) + 1 :].lstrip(b" ")
    return len(value) - (value[:1] in (b'"', b"'"))


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    least: int
    ignore_case: bool = False
    length: Callable[[bytes], int] = len


#: The hex rule has its least length in the pattern, so that ordinary words leave no marks.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""", 6, True, _value_length),
    Rule("access", "AKIA[A-Z0-9]+", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
    Rule("github", "gh[oprsu]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abeoprs]-[A-Za-z0-9-]+", 20),
    Rule("google", "AIza[A-Za-z0-9_-]+", 39),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
)


class Scanner:
    """The compiled rules.  The automaton's states are lists that hold their next states, by byte."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        patterns = [(r.pattern, r.ignore_case) for r in rules]
        self.marks = self._linked(compile_rules(patterns, backward=True, anywhere=True))
        self.longest = [compile_rules([p], backward=False, anywhere=False) for p in patterns]
        self.dead = [np.flatnonzero((a.step == np.arange(len(a.step))[:, None]).all(axis=1) & (a.accepts == 0)) for a in self.longest]
        self.tables = [a.step.tolist() for a in self.longest]

    @staticmethod
    def _linked(automaton) -> list:
        states: list[list] = [[] for _ in automaton.step]
        for state, row, accepted in zip(states, automaton.step, automaton.accepts):
            state.extend(states[i] for i in row)
            state.append(int(accepted))
        return states[automaton.start]

    def scan(self, data: bytes) -> list[tuple[int, int, int]]:
        """``(start, rule number, end)`` of all matches in order, as byte positions."""
        state, marks = self.marks, []
        for at, byte in enumerate(data[::-1]):
            state = state[byte]
            if state[256]:
                marks.append((len(data) - 1 - at, state[256]))
        found = []
        behind = [0] * len(self.rules)
        for start, rules in reversed(marks):
            for i, rule in enumerate(self.rules):
                if rules >> i & 1 and start >= behind[i]:
                    end = behind[i] = self._end(i, data, start)
                    if rule.length(data[start:end]) >= rule.least:
                        found.append((start, i, end))
        return found

    def _end(self, i: int, data: bytes, start: int) -> int:
        table, accepts, dead = self.tables[i], self.longest[i].accepts, self.dead[i]
        state = end = self.longest[i].start
        for at in range(start, len(data)):
            state = table[state][data[at]]
            if accepts[state]:
                end = at + 1
            elif state in dead:
                break
        return end


@lru_cache(maxsize=2)
def _scanner(rules: tuple[Rule, ...]) -> Scanner:
    """Compiled once per Python worker."""
    return Scanner(rules)


def text_spans(scanner: Scanner, text: str) -> list[dict]:
    """Matches with positions in code points, by start and then by the order of the rules."""
    data = text.encode("utf-8", "surrogatepass")
    found = scanner.scan(data)
    if found and len(data) != len(text):
        chars = np.concatenate(([0], np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)))
        found = [(int(chars[a]), i, int(chars[b])) for a, i, b in found]
    return [{"kind": scanner.rules[i].kind, "start": a, "end": b} for a, i, b in sorted(found)]


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id, spans`` for every row; ``spans`` is an array of ``kind, start, end`` (end exclusive).

    Null and empty texts have no spans.  Repeated rows and missing doc_ids are
    kept as they are, other columns are ignored, and an empty table gives an
    empty result.
    """

    def run(batches: Batches) -> Batches:
        scanner = _scanner(rules)
        for batch in slices(batches):
            yield pd.DataFrame({"doc_id": batch.doc_id, "spans": [text_spans(scanner, t or "") for t in batch.text]})

    return documents.select("doc_id", "text").mapInPandas(run, "doc_id long, spans array<struct<kind: string, start: long, end: long>>")
