"""Toxicity scores from a weighted lexicon.

Texts are folded first: case, look-alike letters of other alphabets, and digits
or signs that stand for letters.  An Aho-Corasick automaton then finds all terms
of the lexicon in one pass.  Terms inside an exception phrase do not count.  The
summed weights, normalised by the text's length, give the score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from heapq import nsmallest
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Letters of the Cyrillic and Greek alphabets that look like Latin ones.
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "х": "x", "у": "y", "і": "i", "ѕ": "s", "ј": "j",
               "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "А": "a", "Е": "e", "О": "o", "Р": "p", "С": "c",
               "Х": "x", "У": "y", "І": "i", "Ѕ": "s", "К": "k", "М": "m", "Т": "t", "В": "b", "Н": "h",
               "α": "a", "ο": "o", "ι": "i", "ν": "v", "ρ": "p", "τ": "t", "υ": "u", "κ": "k"}
#: Digits and signs written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Phrases in which a lexicon term is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash collection", "circus clown", "clown fish", "pond scum", "sore loser")
MAX_LABELLED = 30_000

_ALIKE = [(a.encode(), b.encode()) for a, b in LOOK_ALIKES.items()]
_FOLD = bytearray(32 if i < 128 else i for i in range(256))
for _i in range(26):
    _FOLD[65 + _i] = _FOLD[97 + _i] = 97 + _i
for _a, _b in DIGITS.items():
    _FOLD[ord(_a)] = ord(_b)
_FOLD = bytes(_FOLD)
_LOOSE_SIGNS = re.compile(rb"[@$]+(?![A-Za-z0-9])")


def fold(text: str | None) -> str:
    """Lower-case letters and single bytes, everything else a space, with a
    space at both ends.  Full-width and other compatibility forms count as
    their plain letters."""
    data = unicodedata.normalize("NFKC", text or "").encode()
    if b"\xd0" in data or b"\xd1" in data or b"\xce" in data or b"\xcf" in data:
        for a, b in _ALIKE:
            data = data.replace(a, b)
    if b"$" in data or b"@" in data:
        data = _LOOSE_SIGNS.sub(b" ", data)
    return f" {data.translate(_FOLD).decode('latin-1')} "


@dataclass
class Lexicon:
    """Folded terms with weights, and the summed weight per root of the length
    at which the score is 0.7."""

    weights: dict[str, float]
    level: float = 1.0
    exceptions: Sequence[str] = field(default=EXCEPTIONS)

    def automaton(self):
        import ahocorasick

        out = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            out.add_word(f" {term} ", (len(term) + 2, weight))
        for phrase in self.exceptions:
            out.add_word(fold(phrase), (len(fold(phrase)), None))
        out.make_automaton()
        return out


def strength(automaton, text: str | None) -> float:
    """Summed weights of the terms found, over a slowly growing function of the length."""
    folded = fold(text)
    hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(folded)] if len(automaton) else []
    safe = [(a, b) for a, b, weight in hits if weight is None]
    total = sum(w for a, b, w in hits if w is not None and not any(x <= a and b <= y for x, y in safe))
    return total / np.log2(2 + len(folded) / 1000)


def learn_lexicon(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", max_labelled: int = MAX_LABELLED, min_texts: int = 4, min_odds: float = 20,
                  exceptions: Sequence[str] = EXCEPTIONS) -> Lexicon:
    """Learn terms and weights from labelled documents (label 1 is toxic).

    At most ``max_labelled`` documents, those with the smallest hashed ids, are
    read.  A term must be at least ``min_odds`` times as frequent among toxic texts
    and stand in ``min_texts`` different ones.  Texts with the same two words of
    smallest hash, other than the term, count as copies of one text, so words that
    merely stand in copies of a toxic text are left out.  Without toxic examples the
    lexicon is empty.
    """
    truth = (labels.filter(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
             .agg(F.max(label_col).cast("double").alias("label"))
             .orderBy(F.xxhash64("id"), "id").limit(max_labelled))
    chosen = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
              .join(F.broadcast(truth), "id"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean, toxic, kinds = Counter(), Counter(), {}
            for _, text, label in zip(*(c.to_pylist() for c in batch.columns)):
                words = {w for w in fold(text).split(" ") if len(w) > 2}
                if label <= 0.5:
                    clean.update(words)
                    continue
                toxic.update(words)
                # Two words by each hash, as one of them may be the term itself.
                first, second = (nsmallest(2, words, key=lambda w: crc32(w.encode(), seed)) for seed in (1, 2))
                for word in words:
                    kinds.setdefault(word, set()).add(" ".join(next((w for w in x if w != word), "") for x in (first, second)))
            words = list(clean.keys() | toxic.keys())
            yield pa.RecordBatch.from_arrays(
                [pa.array(words, pa.string()), pa.array([clean[w] for w in words], pa.int64()),
                 pa.array([toxic[w] for w in words], pa.int64()),
                 pa.array([list(kinds.get(w, ())) for w in words], pa.list_(pa.string()))],
                ["word", "clean", "toxic", "kinds"])

    sizes = truth.agg(F.sum("label"), F.count(F.lit(1))).first()
    n_toxic, n_clean = sizes[0] or 0, (sizes[1] or 0) - (sizes[0] or 0)
    counts = (chosen.mapInArrow(count, "word string, clean long, toxic long, kinds array<string>").groupBy("word")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"),
                   F.size(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("kinds"))
              .filter(F.col("kinds") >= min_texts))
    odds = F.log(((F.col("toxic") + 0.5) / (n_toxic + 1)) / ((F.col("clean") + 0.5) / (n_clean + 1)))
    ranked = counts.withColumn("weight", odds).filter(F.col("weight") > float(np.log(min_odds))).orderBy("word").collect()
    weights = {r["word"]: float(r["weight"]) for r in ranked}
    lexicon = Lexicon(weights, exceptions=exceptions)
    if weights:
        found = (_strengths(chosen, lexicon).join(F.broadcast(truth), "id").select("strength", "label").toPandas()
                 .sort_values("strength", ascending=False))
        hits = found["label"].to_numpy().cumsum()
        quality = 2 * hits / (np.arange(1, len(hits) + 1) + n_toxic)
        value = found["strength"].to_numpy()
        quality[np.append(value[1:] == value[:-1], False) | (value <= 0)] = 0
        best = int(np.argmax(quality))
        below = value[value < value[best]]
        lexicon.level = float((value[best] + (below[0] if len(below) else 0)) / 2)
    return lexicon


def _strengths(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = [strength(automaton, t.as_py()) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], ["id", "strength"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, strength double")


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Id, ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from a
    score of 0.7) of every document.

    Null and empty texts, and texts without a lexicon term, score 0.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    score = F.col("strength") / (F.col("strength") + F.lit(lexicon.level * 3 / 7))
    return (_strengths(source, lexicon)
            .select(F.col("id").alias(id_col), F.when(F.col("strength") > 0, score).otherwise(0.0).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0)))
