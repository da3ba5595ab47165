"""Mined phrases against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from contrail.llm import collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, least, longest, top):
    """The same phrases, by counting all of them in one dictionary per language."""
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            own = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(own)
            found[lang or "und"].update(" ".join(own[i:i + k]) for k in range(1, longest + 1) for i in range(len(own) - k + 1))
    out = []
    for lang, count in found.items():
        chosen = {tuple(p.split(" ")): a for p, a in count.items() if a >= least and " " in p}
        inside = {w[i:i + k] for w, a in chosen.items() for k in range(2, len(w)) for i in range(len(w) - k + 1)
                  if 100 * a >= 50 * count[" ".join(w[i:i + k])]}
        ranked = []
        for w, a in chosen.items():
            if w not in inside:
                parts = [(count[" ".join(w[:k])], count[" ".join(w[k:])]) for k in range(1, len(w))]
                score, _, l, r = min((10 ** 6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(parts))
                ranked.append((-score, -a, " ".join(w).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with a very frequent word, fixed phrases, odd white space and control characters."""
    pick = random.Random(4)
    words = ["the"] * 9 + ["New York City", "new york", "of course,", "a\tb", "x\x01y", "Été", "z", "zz.", "no\nway"]
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(0, 60))) for _ in range(90)]
    return [*((pick.choice(["en", "de", None]), t) for t in texts), ("en", None), ("", "  . "), ("de", "the " * 400)]


@pytest.mark.parametrize("least, longest, top, budget", [(10, 3, 2000, 1_000_000), (3, 3, 5, 40), (2, 4, 50, 300), (5, 2, 9, 7)])
def test_phrases_equal_a_plain_count(spark, rows, least, longest, top, budget):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, total int, phrase string").repartition(3)
    got = collocations.mine_collocations(docs, least=least, longest=longest, top=top, budget=budget)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, least, longest, top)


def test_no_rows_no_phrases(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
