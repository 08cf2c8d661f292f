"""The filter audit against a plain count over every order."""

import re
from itertools import permutations

from tabml.llm.filter_audit import audit_orders, text_failures

NAMES = "ABCDE"


def plain_failures(rows):
    """Filters every (doc_id, text) fails."""
    out = []
    for doc_id, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            any(other is not None and (doc_id is None or other < doc_id) and (t or "") == text for other, t in rows),
        ]
        out.append({n for n, failed in zip(NAMES, tests) if failed})
    return out


def plain_audit(documents):
    """(part, order, step) -> counts, for documents as (part, failed, good, toxic)."""
    out = {}
    for part in {d[0] for d in documents}:
        mine = [d for d in documents if d[0] == part]
        for order in permutations(NAMES):
            left = mine
            for step, name in enumerate(order, 1):
                here = [d for d in left if name in d[1]]
                failing = [d for d in mine if name in d[1]]
                left = [d for d in left if name not in d[1]]
                out[part, "".join(order), step] = [
                    len(left), len(here), len(failing) - len(here), sum(len(d[1]) == 1 for d in failing),
                    sum(d[2] is True for d in here), sum(d[3] is True for d in here),
                ]
        for name in NAMES:
            places = [(o, o.index(name) + 1) for o in map("".join, permutations(NAMES))]
            total = sum(out[part, o, s][1] for o, s in places)
            for o, s in places:
                out[part, o, s].append(total)
    return out


def texts():
    prose = " ".join(f"word{i}" for i in range(120))
    return [
        (1, prose), (2, prose), (3, prose.upper()), (4, prose + " 5 %"), (5, "same " * 150), (6, "A B"), (7, None),
        (8, ""), (9, " \t\n"), (10, "Ä" * 9 + "A"), (None, prose), (12, " ".join(["x"] * 25 + [f"w{i}" for i in range(100)])),
        (13, "\x0b".join(f"word{i}" for i in range(100))), (14, "a|b " * 3), (14, "a|b " * 3),
    ]


def test_failures_of_odd_texts(spark):
    rows = texts()
    docs = spark.createDataFrame([(i, t, "en", "clash") for i, t in rows], "doc_id long, text string, lang string, A string")
    got = sorted((str(r.doc_id), sorted(n for n in NAMES if r[n])) for r in text_failures(docs).collect())
    assert got == sorted((str(i), sorted(failed)) for (i, _), failed in zip(rows, plain_failures(rows)))


def test_audit_equals_a_count_over_all_orders(spark):
    failed = plain_failures(texts())
    marks = [(True, False), (False, True), (None, None)]
    documents = [(["en", "fr", None][i % 3], failed[i % len(failed)], *marks[i % 3 - i % 2]) for i in range(40)]
    rows = [(p, g, t, *[n in f or None for n in NAMES]) for p, f, g, t in documents]
    table = spark.createDataFrame(rows, "part string, good boolean, toxic boolean, " + ", ".join(f"{n} boolean" for n in NAMES))
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in audit_orders(table, NAMES).collect()}
    assert got == plain_audit([(p or "", f, g, t) for p, f, g, t in documents])


def test_no_documents_give_no_rows(spark):
    table = spark.createDataFrame([], "part string, good boolean, toxic boolean, A boolean, B boolean")
    assert audit_orders(table, "AB").count() == 0
