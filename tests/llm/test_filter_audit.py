"""The filter audit against a plain loop over all orders.  All texts are made up."""

import itertools
import random

import pytest

from chainlake.llm import filter_audit


def failures(rows):
    """For each row, the letters of the filters it fails."""
    seen = {}
    for doc_id, text, _ in rows:
        key = (doc_id is None, doc_id or 0)
        seen[text or ""] = min(seen.get(text or "", key), key)
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        yield {letter for letter, fails in {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": seen[text] < (doc_id is None, doc_id or 0),
        }.items() if fails}


def audit(rows, good, toxic):
    failed = list(failures(rows))
    out, removed_by = {}, {}
    for part in {r[2] or "" for r in rows}:
        mine = [i for i, r in enumerate(rows) if (r[2] or "") == part]
        for order in map("".join, itertools.permutations("ABCDE")):
            left = mine
            for step, letter in enumerate(order, 1):
                fails = [i for i in mine if letter in failed[i]]
                removed = [i for i in left if letter in failed[i]]
                left = [i for i in left if letter not in failed[i]]
                out[part, order, step] = [len(left), len(removed), len(fails) - len(removed),
                                          sum(failed[i] == {letter} for i in mine),
                                          sum(rows[i][0] in good for i in removed), sum(rows[i][0] in toxic for i in removed)]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(removed)
    return {(*key, *values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [None, "", "short", "A" * 40, "é" * 60 + " X", "one # sign"]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([20, 4000]))}" for _ in range(rng.choice([150, 199, 200, 260]))]
        texts.append(" ".join(words) + rng.choice(["", "\x0b", " LOUD" * 8, " 5 %"]))
    return [(i, rng.choice(texts), rng.choice(["web", "books", "", None])) for i in range(1, 400)] + [(None, texts[-1], "web"), (None, "alone", "odd")]


def test_audit_equals_a_loop_over_all_orders(spark, rows):
    documents = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, source string, good int, part string")
    labels = [(i, i % 3 and 1, None if i % 5 else 1) for i in range(0, 300, 2)]
    found = filter_audit.audit_orders(filter_audit.count_failures(
        documents, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))).collect()
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    expected = audit(rows, good, toxic)
    assert len(found) == len(expected) == 4 * 120 * 5
    assert set(map(tuple, found)) == expected


def test_empty_tables(spark, rows):
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.count_failures(documents.limit(0), labels)).count() == 0
    assert filter_audit.count_failures(documents, labels).agg({"good": "sum"}).first()[0] == 0


def test_other_numbers_of_filters(spark):
    cells = spark.createDataFrame([("all", 3, 5, 1, 0), ("all", 1, 2, 0, 0)], "part string, mask int, documents long, good long, toxic long")
    found = {(r.filter_order, r.step): (r.removed, r.redundant, r.shapley) for r in filter_audit.audit_orders(cells, "XY").collect()}
    assert found == {("XY", 1): (7, 0, 9), ("XY", 2): (0, 5, 5), ("YX", 1): (5, 0, 5), ("YX", 2): (2, 5, 9)}
    with pytest.raises(ValueError):
        filter_audit.audit_orders(cells, "ABCDEFG")
