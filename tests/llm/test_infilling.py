"""Fill-in-the-middle output against a plain version of the rule. The texts are made up."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from carepulse.llm import infilling

TEXTS = [None, "", " ", "one", "  one", "one two\n", "has <P> in it " * 5, "<M>", "<S", "ends with < and <S and <P " * 9,
         "ünï çödé 😀 １２ x y end " * 30, "x" * 50_000, "word " * 20_000, "a\tb\x0bc\x0cd\re\x1cf\x85g"]


def expected(doc_id, text):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n = len(units)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in (0, 8, 16, 24)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 80:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    # Each text under several ids, so that it takes every form, and one row twice.
    rows = [(100 * k + i, text, "r", "p") for i, text in enumerate(TEXTS) for k in range(12)]
    return [*rows, rows[-1], rows[-1], (None, "no id here at all", "r", "p"), (None, None, None, None)]


@pytest.mark.parametrize("units", [3, 1000])
def test_output_and_restored_text(spark, rows, units, monkeypatch):
    monkeypatch.setattr(infilling, "UNITS", units)
    kept = [r for r in rows if units > 3 or len(r[1] or "") < 10_000]
    docs = spark.createDataFrame(kept, "doc_id long, text string, row string, place string").repartition(3)
    plain = sorted((expected(*r[:2]) for r in kept), key=str)
    assert {r[2] for r in plain} == {"plain", "spm", "psm"}
    assert sorted(map(tuple, infilling.output_texts(docs).collect()), key=str) == plain
    digests = [(*r[:5], hashlib.sha256(r[5].encode()).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
               for r, t in ((expected(*r[:2]), r[1]) for r in kept)]
    assert sorted(map(tuple, infilling.output_digests(docs).collect()), key=str) == sorted(digests, key=str)


def test_one_shuffle_and_empty_table(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string, place string")
    found = infilling.output_digests(docs)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert infilling.output_digests(docs.where(F.lit(False))).count() == 0
