"""Quality rules: ordered threshold rules learned from labelled documents.

``measure`` counts words, symbols, repeated lines and repeated phrases of whole texts.
``learn_rules`` grows a decision list by sequential covering: it adds the threshold condition
with the best information gain until a rule covers low-quality documents only, prunes the rule
on held-back rows, drops what the rule covers and starts again. ``low_quality`` turns the list
into one conditional Spark expression, so judging documents needs no model file and no Python.

Null and empty texts count as texts without words. Repeated rows and ties are judged alike. With
no labels, or labels of one kind only, the list is empty and rejects nothing.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratum.llm.tables import documents
from stratum.session import read_table

#: At most so many labelled documents are used to learn the rules.
MAX_LABELLED = 20_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_capitals", "n_lines")
#: What the rules look at, as shares of the counts above.
SHARES = {
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "word_length": ("word_chars", "n_words"),
}

_BLANKS = b" \t\n\r\x0b\x0c"
_CAPITALS = bytes(range(65, 91))


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    letters = text.translate(None, _BLANKS)
    lines = [line for line in text.split(b"\n") if line.strip(_BLANKS)]
    triples = list(zip(words, words[1:], words[2:]))
    often, repeated = Counter(triples), 0
    if len(often) < len(triples):
        last = -1  # the last word that is counted
        for at, triple in enumerate(triples):
            if often[triple] > 1:
                repeated += at + 2 - max(last, at - 1)
                last = at + 2
    return (
        len(words),
        len(letters.decode(errors="replace")),
        len(letters) - len(letters.translate(None, b"#*$%&|<>")),
        len(lines) - len(set(lines)),
        repeated,
        len(set(words)),
        len(letters) - len(letters.translate(None, _CAPITALS)),
        len(lines),
    )


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def _counts(texts: pa.Array) -> pa.Array:
    rows = [_count(text.as_py() or b"") for text in texts]
    columns = zip(*rows) if rows else [[] for _ in COUNTS]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], COUNTS)


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of COUNTS to ``docs``; columns of these names are replaced.

    Words are separated by ASCII blanks. n_repeat_words counts the words in three-word windows
    that occur twice or more in the text; n_dup_lines the non-blank lines equal to an earlier one.
    """
    kept = [docs[c] for c in docs.columns if c not in COUNTS]
    counted = docs.select(*kept, _counts(docs[text].cast("binary")).alias("_counts"))
    return counted.select(*[c for c in counted.columns if c != "_counts"], "_counts.*")


class Condition(NamedTuple):
    share: str
    above: bool
    threshold: float


Rule = tuple[Condition, ...]


def _share(name: str) -> Column:
    part, whole = SHARES[name]
    return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))


def _covers(rule: Rule, x: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for c in rule:
        out &= x[c.share] > c.threshold if c.above else x[c.share] <= c.threshold
    return out


def _grow(x: dict[str, np.ndarray], bad: np.ndarray, most: int) -> Rule:
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while len(rule) < most and (~bad[inside]).any():
        before = np.log2(bad[inside].mean())
        best = (0.0, None)
        for share, values in x.items():
            for t in np.unique(np.quantile(values[inside], np.linspace(0.02, 0.98, 49))):
                for above in (True, False):
                    now = inside & (values > t if above else values <= t)
                    if hits := int((now & bad).sum()):
                        gain = hits * (np.log2(hits / now.sum()) - before)
                        best = max(best, (gain, Condition(share, above, float(t))), key=lambda b: b[0])
        if best[1] is None:
            break
        rule += (best[1],)
        inside = _covers(rule, x, len(bad))
    return rule


def learn_rules(shares: dict[str, np.ndarray], low: np.ndarray, precision: float = 0.95, most_rules: int = 12, most_conditions: int = 4) -> list[Rule]:
    """Rules for low-quality rows, in the order in which they were found.

    shares: a value per row for each name in SHARES; low: whether the row is of low quality.
    A third of the rows is held back: a rule is cut to the length that does best there, and
    counts only if at least ``precision`` of what it covers there is of low quality.
    """
    low = np.asarray(low, bool)
    held = np.arange(len(low)) % 3 == 2
    left = np.ones(len(low), bool)
    rules: list[Rule] = []
    while len(rules) < most_rules:
        grow, prune = left & ~held, left & held
        if not low[grow].any() or low[grow].all():
            break
        x, y = {k: v[grow] for k, v in shares.items()}, {k: v[prune] for k, v in shares.items()}
        rule = _grow(x, low[grow], most_conditions)

        def worth(r: Rule) -> tuple[float, int]:
            hit = _covers(r, y, int(prune.sum()))
            good, bad = int((hit & ~low[prune]).sum()), int((hit & low[prune]).sum())
            return (bad - good) / max(1, bad + good), bad

        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())
        value, found = worth(rule)
        if not rule or not found or (value + 1) / 2 < precision:
            break
        rules.append(rule)
        left &= ~_covers(rule, shares, len(low))
    return rules


def low_quality(rules: list[Rule]) -> Column:
    """The number of the first rule that a measured document meets, else null."""
    out = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules, 1))):
        met = F.lit(True)
        for c in rule:
            met = met & (_share(c.share) > c.threshold if c.above else _share(c.share) <= c.threshold)
        out = F.when(met, F.lit(number)).otherwise(out)
    return out


def rules_from_labels(docs: DataFrame, labels: DataFrame, key: str = "doc_id", max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the rules from up to ``max_labelled`` documents with a label in ``quality`` (0: low).

    The sample is taken by a hash of the key. It is small enough to be broadcast and to be
    learned from in one place, however many labels there are.
    """
    sample = labels.where("quality is not null").select(F.col(key).alias("_key"), (F.col("quality") == 0).alias("_low"))
    sample = sample.where("_key is not null").orderBy(F.xxhash64("_key"), "_key", "_low").limit(max_labelled)
    found = docs.select(F.col(key).alias("_id"), "text").join(F.broadcast(sample), F.col("_id") == F.col("_key"))
    rows = measure(found).select("_id", "_low", *[_share(s).alias(s) for s in SHARES]).toPandas()
    rows = rows.sort_values(["_id", "_low", *SHARES], ignore_index=True)
    return learn_rules({s: rows[s].to_numpy(float) for s in SHARES}, rows["_low"].to_numpy(bool))


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Measure documents and add base_failed, the number of the learned rule met, and kept.

    base_failed: under 50 words, or more than half of them in repeated three-word phrases.
    """
    rules = rules_from_labels(docs, labels)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = measure(docs).withColumn("base_failed", failed).withColumn("rule", low_quality(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document: its counts, whether it fails the base limits, and whether it is kept."""
    judged = judge(documents(spark, data_dir).select("doc_id", "text"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")
