"""Periodic runs against a search over all periods and positions."""

import hashlib
import random

from tabml.llm.periodic_runs import periodic_runs, summarise_runs


def plain_runs(words, least=12):
    """(start, length, period) of all runs, by start, then period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def sequences():
    rng = random.Random(3)
    for i in range(400):
        words = [rng.choice("aAbü"[: 1 + i % 4]) for _ in range(rng.randrange(90))]
        if i % 2 and words:
            begin, period = rng.randrange(len(words)), rng.randrange(1, len(words) + 1)
            words = [w if j < begin else words[begin + (j - begin) % period] for j, w in enumerate(words)]
        yield words
    yield ["x"] * 3000
    yield [f"w{i % 700}" for i in range(2500)]
    yield ["x"] * 500 + ["y"] + ["x"] * 500
    fibonacci = ["a", "ab"]
    while len(fibonacci[-1]) < 600:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    yield list(fibonacci[-1])


def test_equals_search_over_all_periods(spark):
    texts = [" ".join(words) for words in sequences()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in periodic_runs(table).collect():
        words = row.text.split()
        want = plain_runs(words)
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapse(words, want)


def test_odd_texts_and_summary(spark):
    repeated = "\t".join(["one", "two"] * 6)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "  a  b\n"), (5, repeated), (5, repeated), (None, "z " * 11), (7, "Z z " * 3 + "z " * 12)]
    table = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    got = sorted(summarise_runs(periodic_runs(table)).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    empty = (0, None, None, None, None, digest(""))
    assert [tuple(r)[1:] for r in got[:4]] == [(*empty, digest(t)) for t in ("", "", "", "a b")]
    assert [tuple(r) for r in got[4:6]] == [(5, 1, 0, 12, 2, 6000, digest("0,12,2\n"), digest("one two"))] * 2
    assert tuple(got[6]) == (7, 1, 5, 13, 1, 13000, digest("5,13,1\n"), digest("Z z Z z Z z"))
    assert tuple(got[7]) == (None, *empty, digest("z " * 10 + "z"))
    assert summarise_runs(periodic_runs(table.limit(0))).count() == 0
