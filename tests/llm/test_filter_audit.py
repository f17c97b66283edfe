"""Filter orders against a replay of every order over the single documents. The texts are made up."""

from __future__ import annotations

import itertools
import re
from collections import Counter

from carepulse.llm import filter_audit

LONG = " ".join(f"w{i}" for i in range(60))
TEXTS = [None, "", "  \n", LONG, LONG, LONG, f"{LONG} #", f"{LONG} #", "same " * 70, "SAME " * 70, "A" * 50_000, f"{LONG} Ünï ÇÖ",
         "a b", "a b", LONG.upper(), f"x* {LONG}", "$ " * 49, "$ " * 50]
SCHEMA = "doc_id long, text string, source string, part string, mask string, docs string, good string, cells string"


def failures(text, doc_id, rows):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)}


def replay(rows, good, toxic):
    """Applies the filters to each document, one order after the other."""
    failed = [(source or "", i, failures(t or "", i, rows)) for i, t, source, *_ in rows]
    found, total = {}, Counter()
    for part in {f[0] for f in failed}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = own = [f for f in failed if f[0] == part]
            for step, letter in enumerate(order, 1):
                out = [f for f in left if f[2][letter]]
                left = [f for f in left if not f[2][letter]]
                fails = [f for f in own if f[2][letter]]
                found[part, order, step] = (len(left), len(out), len(fails) - len(out),
                                            sum(sum(f[2].values()) == 1 for f in fails),
                                            sum(f[1] in good for f in out), sum(f[1] in toxic for f in out))
                total[part, letter] += len(out)
    return {key: (*value, total[key[0], key[1][key[2] - 1]]) for key, value in found.items()}


def test_all_orders(spark):
    rows = [(i, t, ["b", "a", None][i % 3], "p", "m", "d", "g", "c") for i, t in enumerate(TEXTS)]
    rows += [rows[3], rows[3], (None, LONG, "a", *rows[0][3:]), (None, "a b", None, *rows[0][3:])]
    marks = [(i, i % 2, (i + 1) % 4 // 3) for i in range(0, 20, 1) if i % 5] + [(1, 0, 1), (None, 1, 1), (12, None, None)]
    good, toxic = ({m[0] for m in marks if m[k] == 1 and m[0] is not None} for k in (1, 2))
    found = filter_audit.filter_interactions(spark.createDataFrame(rows, SCHEMA),
                                             spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == replay(rows, good, toxic)
    assert len(found) == 3 * 120 * 5


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.filter_interactions(none, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
