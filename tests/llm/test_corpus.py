"""Corpus operators against brute force, exact round trips and held-out accuracy.

The small texts in these tests are made up.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from carepulse.llm import (byte_pairs, chat_format, exact_copies, jobs, language_tags, near_copies, quality_ranking,
                           quality_rules, samples, source_mixing, toxicity, url_rules)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, score string"
ODD_TEXTS = ["", None, "   \n\t", "a", "a b", "one two three four five", "ONE two  three\nfour five", "#$% ### <b>",
             "same line\nsame line\nsame line", "x" * 50_000, "word " * 5_000, "ünï çödé 😀 １２\u00a0x", "it's  I'll <|endoftext|>"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeated rows and ids, and extra columns with the operators' own names."""
    rows = [(i, t, "en" if i % 2 else None, ["b", "a", None][i % 3], 1, "k", "s", "x") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[5], rows[5], (3, "another text with id three", "en", "a", 1, "k", "s", "x"),
             (None, "a", None, "b", 1, "k", "s", "x")]
    return spark.createDataFrame(rows, DOCS)


def pairs(df):
    return [(r["doc_id"], r["text"]) for r in df.select("doc_id", "text").collect()]


def test_fuse_filter_knows_all_its_keys_and_few_others():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 7, 100, 20_000):
        keys = rng.integers(0, 2**63, n).astype(np.uint64)
        built = exact_copies.build_fuse_filter(keys)
        assert exact_copies.probe_fuse_filter(keys, *built).all()
        assert exact_copies.probe_fuse_filter(rng.integers(0, 2**63, 50_000).astype(np.uint64), *built).mean() < 0.01


@pytest.mark.parametrize("split", ["doc_id % 2 = 0", "true", "false"])
def test_exact_copies(odd_docs, split):
    groups = collections.defaultdict(list)
    for doc_id, text in pairs(odd_docs):
        groups[text or ""].append(doc_id)
    found = exact_copies.exact_copies(odd_docs, F.expr(split)).collect()
    largest = {hashlib.sha256(t.encode()).hexdigest(): (max(ids, key=lambda i: -1 if i is None else i), len(ids))
               for t, ids in groups.items()}
    assert len(found) == odd_docs.count()
    assert all((r["keep_id"], r["group_size"]) == largest[r["text_sha256"]] for r in found)
    assert sum(r["kept"] for r in found) == len(groups)
    left = exact_copies.drop_exact_copies(odd_docs, F.expr(split))
    assert left.columns == odd_docs.columns
    assert sorted(t or "" for _, t in pairs(left)) == sorted(groups)


def brute_classes(rows, width, percent):
    sets = []
    for _, text in rows:
        words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
        runs = {tuple(words[k:k + width]) for k in range(len(words) - width + 1)} if len(words) >= width else {tuple(words)}
        sets.append(runs if words else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            root[find(a)] = find(b)
    names = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[find(k)] = min(names.get(find(k), doc_id), doc_id)
    return sorted(((i, len(sets[k]), names.get(find(k))) for k, (i, _) in enumerate(rows)), key=str)


def test_near_copies(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(near_copies, "JOINED", 3)  # so that blocks are compared too
    monkeypatch.setattr(near_copies, "BLOCK", 10)
    monkeypatch.setattr(near_copies, "BLOCK_TOKENS", 600)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    copies = [[w if rng.random() > share else f"n{rng.integers(1000)}" for w in base]
              for share in (0.0, 0.01, 0.02, 0.03) for _ in range(12)]
    quoting = [base[:20] + [f"q{i}_{k}" for k in range(i % 9)] for i in range(40)]
    more = spark.createDataFrame([(100 + i, " ".join(words)) for i, words in enumerate(copies + quoting)],
                                 "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    for width, percent in ((4, 85), (5, 80)):
        found = sorted(map(tuple, near_copies.near_copies(docs, width, percent).collect()), key=str)
        assert found == brute_classes(pairs(docs), width, percent)


def test_source_targets_share_what_capped_sources_leave(spark):
    sizes = {"a": 10, "b": 1000, "c": 500, "d": 0, None: 200}
    rows = source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long"),
                                        (5, 2, 1), 3.0).collect()
    weights, caps = dict(zip("abcd", (5, 2, 1, 5))) | {None: 2}, {s: 3 * n for s, n in sizes.items()}
    target, capped = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(caps[s] for s in capped)
        free = [s for s in sizes if s not in capped]
        target = {s: caps[s] if s in capped else rest * weights[s] / sum(weights[f] for f in free) for s in sizes}
        over = {s for s in free if target[s] > caps[s]}
        if not over:
            break
        capped |= over
    assert {r["source"]: pytest.approx(r["target"]) for r in rows} == target


def test_mixing(odd_docs, spark, sf001):
    rows = source_mixing.mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r["taken"] <= 3 * r["size"] for r in rows)
    mixed = source_mixing.mixed_documents(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.count() == sum(r["copies"] for r in rows)
    by_source = jobs.source_mix(spark, sf001).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"))
    assert all(abs(r["taken"] - r["target"]) <= 0.1 * r["target"] for r in by_source.collect())


def test_token_ids_match_the_tokenizer_and_decode_back(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)
    ranks = byte_pairs.load_ranks(path)
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    plain = tiktoken.Encoding("plain", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_documents(odd_docs, ranks, most_words=3)
    expected = sorted(((i, plain.encode_ordinary(t or ""), (t or "").encode()) for i, t in pairs(odd_docs)), key=str)
    assert sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in encoded.collect()), key=str) == expected
    again = byte_pairs.decode_documents(encoded, ranks).collect()
    assert sorted(bytes(r["decoded"]) for r in again) == sorted(e[2] for e in expected)


def test_quality_ledger(odd_docs):
    ledger = quality_rules.apply_policy(quality_rules.rule_ledger(odd_docs))

    def measure(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts = collections.Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
        return (len(words), sum(map(len, words)), sum(map(text.count, quality_rules.SYMBOLS)), len(lines),
                len(lines) - len(set(lines)), len(covered))

    expected = sorted(((i, *measure(t or "")) for i, t in pairs(odd_docs)), key=str)
    rows = ledger.collect()
    assert sorted((tuple(r)[:7] for r in rows), key=str) == expected
    ablation = {r["rule"]: (r["rejected"], r["rejected_alone"]) for r in quality_rules.rule_ablation(ledger).collect()}
    for k, rule in enumerate(quality_rules.RULES):
        hit = [r["failed"] for r in rows if r["failed"] >> k & 1]
        assert ablation.get(rule, (0, 0)) == (len(hit), sum(f == 1 << k for f in hit))


def test_url_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"),
             ("block", "a.example.net/en/x")]
    urls = [None, "", "no scheme", "http://", "http://net", "http://NET/", "https://www.Example.net/en/1?q#f", "x://example.net/EN/",
            "http://a.example.net/en/xy", "http://notexample.com/de/", "http://m.example.com/de/#a", "ftp://org/fr/", "http://b.org/fr",
            "http://net-x.org/fr/", "http://example.net:80/en/", "http://u.net?a=/", "http://a..net/", "a\nb://x.net/\n"]
    expected = []
    for k, url in enumerate(urls):
        rest = (url or "").partition("://")[2]
        host = re.split("[/?#]", rest, maxsplit=1)[0]
        path = re.split("[?#]", rest[len(host):], maxsplit=1)[0]
        host = host.lower()
        fits = [(len(r), r, v) for v, r in rules if f".{host}".endswith("." + r.partition("/")[0])
                and path.startswith("/" + r.partition("/")[2])]
        expected.append((k, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == expected


def test_chat_round_trip(spark):
    rows = [(1, 0, "user", r"\### Assistant: </turn> ok"), (1, 1, "assistant", r"\b \\e </turn></turn>" + "\n####"),
            (1, None, "assistant", None), (2, 1, "a: b###", "x"), (2, 0, None, ""), (2, 0, None, ""), (None, 0, "assistant", "</turn")]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for r in formatted.withColumn("turns", chat_format.parse_turns(F.col("formatted"))).collect():
        own = sorted((x for x in rows if x[0] == r["conv_id"]), key=lambda x: (x[1] is None, x[1], x[2] or "", x[3] or ""))
        assert [tuple(t) for t in r["turns"]] == [(x[2] or "", x[3] or "") for x in own] and r["identical"]
        parts = r["formatted"].split("</turn>\n")
        assert all(r["formatted"][s["start"]:][:s["length"]] == parts[s["turn"]][s["within"]:] for s in r["loss"])


def test_chat_marks_stand_only_around_turns(spark):
    # Made up: turns whose texts and roles look like the template's own marks.
    texts = [r"\### Assistant: </turn> ok", "a ### b", "a</turn>b", "</turn>", "### ", "#### x", "</turn", "###", "plain"]
    rows = [(-7, 0, "user", texts[0]), (-7, 1, "assistant", texts[0]), (1, 0, "### user", "x"), (1, 1, "</turn>", "x")]
    rows += [(2, i, "assistant", text) for i, text in enumerate(texts)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in chat_format.format_conversations(turns).collect()}
    assert all(r["identical"] for r in found.values())
    assert {i: (r["formatted"].count("### "), r["formatted"].count("</turn>")) for i, r in found.items()} == {
        -7: (2, 2), 1: (2, 2), 2: (len(texts), len(texts))}
    assert found[2]["formatted"].endswith("### assistant: plain</turn>\n")


def test_models_on_held_out_documents(spark, sf001):
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang").collect()}
    tagged = [r for r in jobs.document_languages(spark, sf001).collect() if r["held_out"] and langs[r["doc_id"]]]
    assert np.mean([r["lang_pred"] == langs[r["doc_id"]] for r in tagged]) > 0.97
    for job, label in ((jobs.toxicity_scores, "toxic"), (jobs.quality_scores, "quality")):
        scored = [r for r in job(spark, sf001).collect() if r["held_out"] and r["doc_id"] in labels]
        assert np.mean([r["predicted"] == labels[r["doc_id"]][label] for r in scored]) > 0.93


def test_models_score_odd_texts_and_learn_from_nothing(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int, quality int, lang string")
    some = odd_docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), (F.col("doc_id") % 2).cast("int").alias("quality"), "lang")
    for labels in (none, some):
        for scored in (toxicity.score_toxicity(odd_docs, toxicity.train_toxicity(odd_docs, labels)),
                       quality_ranking.score_quality(odd_docs, quality_ranking.train_quality(odd_docs, labels)),
                       language_tags.predict_languages(odd_docs, language_tags.train_languages(odd_docs, labels))):
            rows = scored.collect()
            assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)


@pytest.mark.parametrize("stretch", [2, 3, 1000])
def test_passes_match_all_paths(stretch, monkeypatch):
    monkeypatch.setattr(language_tags, "STRETCH", stretch)
    rng = np.random.default_rng(5)
    scores, switch, lengths = rng.normal(size=(13, 3)), rng.normal(size=(3, 3)), np.array([4, 1, 2, 6])
    passes, first = language_tags.run_passes(scores, lengths, switch), 0
    for n in lengths:
        total, steps = np.zeros((n, 3)), np.zeros((3, 3))
        for path in itertools.product(range(3), repeat=int(n)):
            weight = np.exp(sum(scores[first + t, y] for t, y in enumerate(path)) + sum(switch[a, b] for a, b in zip(path, path[1:])))
            total[range(n), path] += weight
            for a, b in zip(path, path[1:]):
                steps[a, b] += weight
        assert np.allclose(passes.word_chances()[first:first + n], total / total.sum(axis=1, keepdims=True))
        if n > 1:
            assert np.allclose(passes.expected_steps(np.arange(first + 1, first + n)), steps * (n - 1) / steps.sum())
        first += n


def test_sample_keeps_rare_labels_and_counts_ids_once(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    docs = ids.select("doc_id", F.concat(F.lit("text "), "doc_id").alias("text"))
    often = spark.range(3_000).select(F.lit(7).cast("long").alias("doc_id"), F.concat(F.lit("again "), "id").alias("text"))
    labels = ids.withColumn("lang", F.when(F.col("doc_id") == 7, "rare").otherwise("common"))
    rows = samples.labelled_sample(docs.unionByName(often), labels, "lang", 100).collect()
    assert len(rows) == 100 and [r["text"] for r in rows if r["label"] == "rare"] == ["again 0"]


def test_tagging_many_texts_takes_bounded_memory():
    model = language_tags.LanguageModel(["de", "en"], np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64),
                                        np.zeros((1 << language_tags.FEATURE_BITS, 2), dtype=np.float32), np.zeros((2, 2)))
    texts = pa.array(["a few words " * 100] * 4_000)
    batch = pa.RecordBatch.from_arrays([texts], names=[language_tags.WHOLE_TEXT])
    tracemalloc.start()
    try:
        rows = sum(b.num_rows for b in language_tags.tag_batches([batch], model, []))
        most = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 4_000
    assert most < 60e6


def test_texts_without_spaces_and_texts_that_switch_language(spark, sf0001):
    # Made up: sentences in Japanese, written without spaces.
    rng = np.random.default_rng(8)
    parts = ["今日は", "天気が", "とても", "良いので", "公園へ", "行きました", "友達と", "一緒に", "本を", "読みます", "電車で", "帰ります"]
    own = [(-1 - i, "".join(rng.choice(parts, 12)) + "。", "ja") for i in range(300)]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "lang").unionByName(
        spark.createDataFrame(own, "doc_id long, text string, lang string"))
    model = language_tags.train_languages(docs, docs.select("doc_id", "lang"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_tags.predict_languages(docs, model).collect()}
    assert all(found[i] == "ja" for i, _, _ in own)
    # The first 40 words of an English text and then of a German one.
    words = {lang: docs.where((F.col("lang") == lang) & (F.length("text") > 400)).first()["text"].split()[:40] for lang in ("en", "de")}
    chances = language_tags.tag_words(" ".join([*words["en"], *words["de"]]), model)
    truth = [model.languages.index(lang) for lang in ("en", "de") for _ in range(40)]
    assert np.mean(chances.argmax(axis=1) == truth) > 0.9


def test_quality_learns_from_every_labelled_document(spark):
    n = 12_000
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', cast(id % 50 as int))").alias("text"))
    labels = spark.range(n).select(F.col("id").alias("doc_id"), F.expr("int(id % 50 >= 20)").alias("quality"))
    model = quality_ranking.train_quality(docs, labels)
    assert model.mean[-1] == pytest.approx(np.log1p(np.arange(50)).mean(), abs=1e-12)
    wrong = quality_ranking.score_quality(docs, model).where("predicted <> int(doc_id % 50 >= 20)")
    assert wrong.count() == 0


def test_near_copies_keep_half_hashes_for_the_second_order(spark, odd_docs):
    rows = near_copies.first_tokens(odd_docs, 4, 85, near_copies.common_levels(odd_docs, 4))
    assert dict(rows.dtypes)["second"] == "array<int>"
    assert rows.where("size(first) <> size(second)").count() == 0
