"""Corpus operators against plain-Python versions on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from contrail.llm import (bpe, fingerprints, license_scan, mixing, near_dedup, quality_rules, sharding, suffix_dedup,
                          toxicity, url_filters)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LONG = " ".join(f"w{i * i % 97}x{i}" for i in range(400))
PASSAGE = "a passage of plain words that stands in two of the documents, long enough to be cut"
SCHEMA = "doc_id long, text string, source string, id string, block int, size string"
# Made-up texts: null, empty, white space, copies, near copies, shared passages, repeated rows and non-ASCII.
ROWS = [(1, LONG, "a"), (2, LONG, "a"), (3, LONG.replace("w0x0", "other"), None), (4, None, "a"), (5, "", "b"),
        (6, " \n\t", "b"), (7, f"one {PASSAGE} end", "b"), (8, f"two {PASSAGE} ünd", "a"), (9, "é" * 80, "c"),
        (10, "x" + "é" * 70, "c"), (11, "short", None), (11, "short", None), (12, "dup line\ndup line\n" * 9, "a"),
        (13, "y" * 300, "b")]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows, with columns named like the operators' own."""
    return spark.createDataFrame([(i, t, s, "x", 1, "y") for i, t, s in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_text_statistics_equal_a_plain_count(docs, empty):
    got = by_id(quality_rules.text_statistics(docs))
    for i, text, _ in ROWS:
        text = text or ""
        words = WORD.findall(text)
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {k for j in range(len(words) - 2) if seen[tuple(words[j:j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"], got[i]["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    assert quality_rules.text_statistics(empty).count() == 0


def test_rules_find_the_bad_texts(spark):
    good = [(i, " ".join(f"word{(i * j) % 50}" for j in range(60 + i % 7)), 1) for i in range(90)]
    bad = [(i + 90, " ".join(f"w{(i * j) % 50}$$$" for j in range(60 + i % 5)), 0) for i in range(60)]
    rows = spark.createDataFrame(good + bad, "doc_id long, text string, quality int")
    rules = quality_rules.learn_rules(rows, rows)
    judged = by_id(quality_rules.judge(quality_rules.text_statistics(rows), rules))
    assert rules and all((judged[i]["rule"] is None) == (q == 1) for i, _, q in good + bad)
    assert quality_rules.learn_rules(rows, rows.limit(0)) == []


def test_urls_follow_the_longest_rule(spark):
    urls = ["http://A.net/x", "http://b.net", "https://m.Example.NET/en/1?q", "x://example.com/de/#a", "no url", "",
            None, "a://fr.org/fr/", "a://adult-x.example.com/en/1", "a://adult-x.example.com/de/1",
            "a://m.Casino-Win.shop", "a://casino-winner.org/x", "a://x.org/casino-win"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_filters.judge_urls(pages, rules).collect()}
    assert [got[i] for i in range(len(urls))] == [
        ("net/", "block"), (None, "allow"), ("example.net/en/", "allow"), ("example.com/de/", "block"), (None, "allow"),
        (None, "allow"), (None, "allow"), ("org/fr/", "allow"), (None, "block"), ("example.com/de/", "block"),
        (None, "block"), (None, "allow"), (None, "allow")]
    assert url_filters.judge_urls(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("block_bytes, hot", [(1 << 20, 64), (400, 64), (400, 1)])
def test_repeated_passages_are_cut_exactly(docs, monkeypatch, block_bytes, hot):
    monkeypatch.setattr(suffix_dedup, "HOT_BLOCKS", hot)
    got, first = by_id(suffix_dedup.remove_repeats(docs, carry=["source"], block_bytes=block_bytes)), {}
    for i, text, source in ROWS:
        data = (text or "").encode()
        gone = set()
        for j in range(len(data) - 49):
            if first.setdefault(data[j:j + 50], i) < i:
                gone.update(range(j, j + 50))
        assert bytes(got[i]["kept"]) == bytes(c for j, c in enumerate(data) if j not in gone)
        assert (got[i]["n_removed"], got[i]["source"]) == (len(gone), source)
        assert got[i]["n_spans"] == sum(j - 1 not in gone for j in gone)


def test_repeats_of_nothing(empty):
    assert suffix_dedup.remove_repeats(empty).count() == 0


def test_licenses_match_whole_texts_and_lines(spark):
    whole = {name: found[-1] for name, found in license_scan.known_licenses().items() if len(found[-1]) > 500}
    changed = {name: "Copyright 2020 A Person\nAll Rights Reserved.\n" + text.split("\n", 1)[1].upper().replace("  ", "\t")
               for name, text in whole.items() if name in ("MIT", "ISC", "BSD-3-Clause")}
    rows = [*whole.items(), *((f"{name} changed", text) for name, text in changed.items()),
            ("line", "x\nreleased under the MIT licence!"), ("null", None), ("none", "released under nothing"),
            ("more", whole["MIT"] + "\nand one more condition")]
    got = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")))
    assert len(whole) >= 12 and all(got[name]["license"] == name for name in whole)
    assert all(got[f"{name} changed"]["license"] == name for name in changed)
    assert [(got[i]["license"], got[i]["notices"]) for i in ("line", "null", "none", "more")] == [
        (None, ["MIT"]), (None, []), (None, []), (None, [])]


@pytest.mark.parametrize("block_bytes", [1 << 20, 700])
def test_fingerprints_of_edited_texts(docs, block_bytes):
    got = by_id(fingerprints.fingerprint_edits(docs, block_bytes=block_bytes))
    texts = [t or "" for _, t, _ in ROWS]
    for k, (i, _, _) in enumerate(ROWS):
        if i == 11:  # two rows with one id
            continue
        text, following = texts[k], texts[(k + 1) % len(texts)]
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[1]["near_next"] == 1.0
    assert got[2]["near_next"] > 0.9 and got[3]["near_next"] == 0.0


def test_likeness_follows_exact_pieces_and_their_order():
    pick = random.Random(2)
    words = ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 9))) for _ in range(3000)]
    long = " ".join(pick.choice(words) for _ in range(20_000))
    other = " ".join(pick.choice(words) for _ in range(20_000))

    def like(a, b):
        return fingerprints.likeness(*fingerprints.fingerprints(pa.array([a, b])))

    n = len(long)
    for share in (0.01, 0.25, 0.5, 0.9):  # the first part stays; exact pieces of the same length tell how much
        edited = long[:int(n * share)] + other[:n - int(n * share)]
        pieces = [{t[i:i + fingerprints.LENGTH] for i in range(len(t) - fingerprints.LENGTH + 1)} for t in (long, edited)]
        exact = 2 * len(pieces[0] & pieces[1]) / sum(map(len, pieces))
        assert exact > 0 and abs(like(long, edited) - exact) < 0.02
    assert like(long, long) == 1 and like("inserted words " + long, long) > 0.99
    assert 0.49 < like(long, long[n // 2:] + long[:n // 2]) < 0.52
    assert like("", None) == 1 and like("", "x") == 0 and like("short", "short") == 1


def test_huge_texts_have_the_anchors_of_the_whole(monkeypatch):
    text = [LONG * 90]
    whole = fingerprints.fingerprints(pa.array(text))[0]
    monkeypatch.setattr(fingerprints, "SLICE_BYTES", 1000)
    assert (fingerprints.fingerprints(pa.array(text))[0] == whole).all()


def test_ids_and_decoded_texts_equal_the_tokenizers(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model, text = Tokenizer.from_file(path), bpe.read_tokenizer(path)
    got = by_id(bpe.decode(bpe.encode(docs, text, carry=["source"], block_bytes=500), text))
    for i, t, source in ROWS:
        ids = model.encode(t or "", add_special_tokens=False).ids
        assert (got[i]["ids"], got[i]["source"]) == (ids, source)
        assert got[i]["decoded"] == model.decode(ids, skip_special_tokens=False)
    assert bpe.encode(empty, text).count() == 0


def test_the_mix_meets_its_targets(docs, empty):
    rows = mixing.mix(docs, block=7).collect()
    assert len(rows) == len(ROWS) and all(r["taken"] <= 2 * r["size"] for r in rows)
    source = {i: s for i, _, s in ROWS}
    for name in {"a", "b", "c", None}:
        own = [r for r in rows if source[r["doc_id"]] == name]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
    assert sum({r["source_size"]: r["target"] for r in rows}.values()) <= 1.5 * sum(r["size"] for r in rows) + 1e-6
    assert mixing.mix(empty).count() == 0


@pytest.mark.parametrize("group", [2000, 1])
def test_near_duplicates_form_groups(docs, group):
    got = by_id(near_dedup.near_duplicates(docs, group=group))
    groups = {i: r["component_id"] for i, r in got.items()}
    # 1 to 3 are copies; 7 and 8 share 13 of 17 shingles.
    assert groups == {**{i: i for i, _, _ in ROWS}, 2: 1, 3: 1, 8: 7}
    assert sorted(i for i, r in got.items() if not r["kept"]) == [2, 3, 8]
    assert got[4]["n_shingles"] == 0 and got[11]["n_shingles"] == 1


def test_shards_are_equal_and_gapless(docs, empty):
    rows = sharding.assign_shards(docs, 4).collect()
    slots = {k: sorted(r["slot"] for r in rows if r["shard"] == k) for k in range(4)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert sorted(map(len, slots.values())) == [3, 3, 4, 4]
    assert sharding.assign_shards(empty, 4).count() == 0


def test_toxic_terms_are_learned_and_seen_through_disguise(spark):
    # Made-up training texts: one insult marks the toxic ones.
    rows = [(i, f"text number{i} says {'idiot' if i % 4 == 0 else 'hello'} to all", int(i % 4 == 0)) for i in range(80)]
    train = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(train, train)
    assert set(lexicon.weights) == {"idiot"}
    odd = ["You 1D10T!!", "an idi\u043et$$$", "idiotic", None, "", "hello"]
    got = by_id(toxicity.score_toxicity(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), lexicon))
    assert [got[i]["predicted"] for i in range(6)] == [1, 1, 0, 0, 0, 0]
    assert toxicity.learn_lexicon(train, train.limit(0)).weights == {}


def test_full_width_insults_are_found():
    # A made-up insult in full-width letters.
    automaton = toxicity.Lexicon({"idiot": 5.0}).automaton()
    assert toxicity.strength(automaton, "you \uff29\uff24\uff29\uff2f\uff34") > 0
