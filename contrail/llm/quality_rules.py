"""Quality rules: a decision list learned from labelled text statistics.

``text_statistics`` measures every text in Arrow batches.  ``learn_rules``
grows threshold conjunctions for the bad label one at a time on a bounded
sample of measured, labelled rows (sequential covering), prunes each on held
rows, and stops when a rule no longer pays.  ``rules_column`` turns the list
into one Spark conditional expression, so applying it is a plain projection
that any engine user can read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm import texts

SYMBOLS = "#*$%&|<>"
STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_upper", "n_digits", "n_marks", "n_lines"]
#: Ratios that rules may test, from the statistics; each is 0 for empty texts.
FEATURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_marks", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_share": ("n_repeat_words", "n_words"),
}
MAX_LABELLED = 20_000

_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS.encode()))
_IS_MARK = np.isin(np.arange(256), list(b"!?;:.,"))
_IS_UPPER = np.isin(np.arange(256), list(range(65, 91)))
_IS_DIGIT = np.isin(np.arange(256), list(range(48, 58)))


def _measure(column: pa.Array) -> dict[str, np.ndarray]:
    out: dict[str, list[np.ndarray]] = {c: [] for c in STATISTICS}
    for _, _, data, offsets in texts.chunks(column):
        starts, ends, first = texts.words(data, offsets)
        text_of = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
        # Characters of words: their bytes without those that continue a character.
        letters = np.concatenate([[0], np.cumsum(ends - starts)])[first]
        continued = texts.counts_per_text((data & 0xC0) == 0x80, offsets)
        sums = texts.running_sums(data)
        hashes = texts.span_hashes(sums, starts, ends)
        three, at = texts.word_windows(hashes, first, 3, False)
        covered = np.zeros(len(starts) + 3, bool)
        at = at[texts.repeated(texts.mix(three + text_of[at] * texts.BASE))]
        for i in range(3):
            covered[at + i] = True
        line_starts, line_ends, line_first = texts.spans(data != 10, offsets)
        has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        line_text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(line_first))
        lines = texts.mix(texts.span_hashes(sums, line_starts, line_ends) + line_text * texts.BASE)
        again = np.zeros(len(lines), bool)
        again[has_word] = texts.later_copies(lines[has_word])
        out["n_words"].append(np.diff(first))
        out["word_chars"].append(np.diff(letters) - continued)
        out["n_symbols"].append(texts.counts_per_text(_IS_SYMBOL[data], offsets))
        out["n_dup_lines"].append(texts.counts_per_text(again, line_first))
        out["n_repeat_words"].append(texts.counts_per_text(covered[:len(starts)], first))
        out["n_upper"].append(texts.counts_per_text(_IS_UPPER[data], offsets))
        out["n_digits"].append(texts.counts_per_text(_IS_DIGIT[data], offsets))
        out["n_marks"].append(texts.counts_per_text(_IS_MARK[data], offsets))
        out["n_lines"].append(texts.counts_per_text(has_word, line_first))
    return {c: np.concatenate(v) if v else np.zeros(0, np.int64) for c, v in out.items()}


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document, its id and the counts named in ``STATISTICS``.

    Null and empty texts have zero everywhere; repeated ids give repeated
    rows.  Other columns, whatever their names, are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _measure(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(found[c], pa.int64()) for c in STATISTICS)],
                ["id", *STATISTICS])

    kind = source.schema["id"].dataType.simpleString()
    return (source.mapInArrow(run, f"id {kind}, " + ", ".join(f"{c} long" for c in STATISTICS))
            .withColumnRenamed("id", id_col))


@dataclass(frozen=True)
class Condition:
    """``feature <= bound`` or ``feature > bound``."""

    feature: str
    above: bool
    bound: float

    def column(self) -> Column:
        top, bottom = FEATURES[self.feature]
        value = F.col(top) if bottom is None else F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0))
        return value > F.lit(self.bound) if self.above else value <= F.lit(self.bound)

    def holds(self, x: dict[str, np.ndarray]) -> np.ndarray:
        return x[self.feature] > self.bound if self.above else x[self.feature] <= self.bound


Rule = tuple[Condition, ...]


def _features(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {name: rows[top].astype(float) if bottom is None else
            np.divide(rows[top], rows[bottom], out=np.zeros(len(rows[top])), where=rows[bottom] > 0)
            for name, (top, bottom) in FEATURES.items()}


def _covers(rule: Sequence[Condition], x: dict[str, np.ndarray], n: int) -> np.ndarray:
    out = np.ones(n, bool)
    for c in rule:
        out &= c.holds(x)
    return out


def _best_condition(x: dict[str, np.ndarray], bad: np.ndarray) -> tuple[float, Condition | None]:
    """The condition with the highest information gain for the bad rows."""
    best, found = 1e-9, None
    p0, n0 = bad.sum(), len(bad)
    for name, values in x.items():
        order = np.argsort(values, kind="stable")
        v, hits = values[order], np.cumsum(bad[order])
        cut = np.flatnonzero(v[1:] > v[:-1])
        if not len(cut):
            continue
        for above in (False, True):
            p = (p0 - hits[cut]) if above else hits[cut]
            n = (n0 - cut - 1) if above else cut + 1
            gain = p * (np.log2((p + 1e-9) / n) - np.log2(p0 / n0))
            i = int(np.argmax(gain))
            if gain[i] > best:
                best, found = float(gain[i]), Condition(name, above, float((v[cut[i]] + v[cut[i] + 1]) / 2))
    return best, found


def cover(rows: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.97,
          min_rows: int = 5, max_conditions: int = 4, max_rules: int = 16) -> list[Rule]:
    """Sequential covering: ordered rules whose rows are bad.

    Two thirds of the rows grow a rule by information gain; the others prune
    its last conditions while precision there does not fall.  A rule is kept
    if at least ``min_precision`` of what it covers is bad; in either case its
    rows are set aside and the next rule is grown from the rest.
    """
    x, bad = _features(rows), np.asarray(bad, bool)
    left, grow = np.ones(len(bad), bool), np.arange(len(bad)) % 3 != 2
    rules: list[Rule] = []
    while len(rules) < max_rules:
        live, rule = left & grow, []
        while len(rule) < max_conditions and bad[live].any() and not bad[live].all():
            _, c = _best_condition({k: v[live] for k, v in x.items()}, bad[live])
            if c is None:
                break
            rule.append(c)
            live &= c.holds(x)

        def precision(conditions: Sequence[Condition], part: np.ndarray) -> float:
            got = _covers(conditions, x, len(bad)) & part
            return (bad[got].sum() + 0.5) / (got.sum() + 1)

        while len(rule) > 1 and precision(rule[:-1], left & ~grow) >= precision(rule, left & ~grow):
            rule.pop()
        got = _covers(rule, x, len(bad)) & left
        if not rule or got.sum() < min_rows:
            break
        if bad[got].mean() >= min_precision:
            rules.append(tuple(rule))
        left &= ~got
    return rules


def learn_rules(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Learn the decision list from labelled documents (label 0 is bad).

    At most ``max_labelled`` documents, those with the smallest hashed ids,
    are measured and train the list, so the sample is bounded and the same in
    every run.  Rows with a null label teach nothing; without labels the list
    is empty.
    """
    truth = (labels.filter(F.col(label_col).isNotNull())
             .groupBy(F.col(id_col).alias("_id")).agg(F.min(label_col).cast("double").alias("_label"))
             .orderBy(F.xxhash64("_id"), "_id").limit(max_labelled))
    chosen = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
              .join(F.broadcast(truth.select("_id")), "_id"))
    sample = (text_statistics(chosen, "_id", "_text").join(F.broadcast(truth), "_id")
              .toPandas().drop_duplicates("_id"))
    sample = sample.iloc[np.argsort(texts.mix(sample["_id"].to_numpy().astype(np.uint64)), kind="stable")]
    return cover({c: sample[c].to_numpy() for c in STATISTICS}, sample["_label"].to_numpy() < 0.5)


def rules_column(rules: Sequence[Rule]) -> Column:
    """The number (from 1) of the first rule that a row of statistics meets, else null."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        test = rule[0].column()
        for c in rule[1:]:
            test = test & c.column()
        out = F.when(test, F.lit(i)).otherwise(out)
    return out


def judge(statistics: DataFrame, rules: Sequence[Rule], min_words: int = 50,
          max_repeat_percent: int = 50) -> DataFrame:
    """Add ``base_failed``, ``rule`` and ``kept`` to text statistics.

    Texts that are too short or mostly repeat their own three-word windows
    fail at once, empty and null texts among them; of the rest, those that
    meet a learned rule are not kept.
    """
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (statistics.withColumn("base_failed", failed).withColumn("rule", rules_column(rules))
            .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull()))
