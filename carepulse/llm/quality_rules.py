"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule. Policies are named lists of rules, so a new
policy, or the question of what one rule costs, reads the ledger and never the
texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^ \t-\r]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Rule name to its failure condition over the measurements. The position in this table is the rule's bit.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "symbols": lambda: F.col("n_symbols") > F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    "long_words": lambda: F.col("word_chars") > 40 * F.col("n_words"),
}

#: Published policies. A policy is never changed, only followed by a new version.
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": ("few_words", "repeated_words", "symbols", "repeated_lines", "long_words"),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[policy])


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _covered_words(windows: Column) -> Column:
    """Words in windows that occur twice or more, from the hash of the window at each word.

    Sorting (hash, position) puts equal windows side by side. The positions of
    those, in order, cover five words each, less what the one before covers.
    """
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(p: Column) -> Column:
        beside = F.filter(p, lambda x, k: F.coalesce(F.get(p, k - 1)["h"] == x["h"], F.lit(False))
                          | F.coalesce(F.get(p, k + 1)["h"] == x["h"], F.lit(False)))
        return F.sort_array(F.transform(beside, lambda x: x["i"]))

    def total(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(x - F.get(at, k - 1),
                                                                                       F.lit(WINDOW)))),
                           F.lit(0).cast("long"), lambda a, x: a + x)

    return _let(_let(placed, repeated), total)


def repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window found twice or more in the list, first finds included."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))
    windows = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW)]))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long"))
                .otherwise(_covered_words(w)))


def _measures(text: Column) -> Column:
    without = text
    for symbol in SYMBOLS:
        without = F.replace(without, F.lit(symbol), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))

    def measured(words: Column) -> Column:
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeated_words(words).alias("n_repeat_words"))

    return F.struct(
        _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), measured).alias("words"),
        (F.length(text) - F.length(without)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                       (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
        .alias("lines"))


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failed rules of every row, in one pass over the texts.

    A null text counts as empty and has no words. Repeated rows get a ledger
    row each. An empty table gives an empty ledger. Extra columns are ignored.

    Returns doc_id, n_words, word_chars, n_symbols, n_lines, n_dup_lines,
    n_repeat_words, failed (bit k is set if rule k of ``RULES`` fails).
    """
    m = _let(F.coalesce(F.col(text_col), F.lit("")), _measures)
    measured = docs.select(F.col(id_col).alias("doc_id"), m.alias("m")).select(
        "doc_id", "m.words.n_words", "m.words.word_chars", "m.n_symbols", "m.lines.n_lines", "m.lines.n_dup_lines",
        "m.words.n_repeat_words")
    bits = [F.when(failed(), F.lit(1 << k)).otherwise(F.lit(0)) for k, failed in enumerate(RULES.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return measured.withColumn("failed", mask.cast("long"))


def apply_policy(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """The ledger with ``kept``: true if the document fails no rule of the policy."""
    return ledger.withColumn("kept", F.col("failed").bitwiseAND(F.lit(policy_mask(policy))) == 0)


def rule_ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """What each rule of a policy rejects: in all, and alone, so that dropping the rule would keep it.

    Documents are first counted by their failure bits, of which there are at
    most two to the number of rules.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, name in enumerate(RULES) if mask >> k & 1])
    hit = F.col("failed").bitwiseAND(F.col("r.bit")) != 0
    return (patterns.withColumn("r", F.explode(rules)).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("rejected"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("rejected_alone")))
