"""Token counts against the tokenizer's own, also where texts are encoded in chunks."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from contrail.llm import bpe, token_counts


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


# Made-up parts: long words, contractions, combining marks, several bytes a character, special tokens, white space.
PARTS = ["thequickbrownfox", "re'really'", "'", "a", "ab", " ", "\n\t", "ẹ́", "漢字", "\U0001f600",
         "İΣ", "2024", "<|endoftext|>", "<|", "the cat sat. "]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=80), st.integers(1, 6), st.sampled_from([40, 64, 100]))
def test_chunks_give_the_count_of_the_whole_text(parts, times, chunk):
    model = bpe.load_tokenizer(bpe.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    text = "".join(parts) * times
    assert token_counts.count_long(model, text, chunk, 24) == len(model.encode(text, add_special_tokens=False))


def test_counts_of_odd_rows(spark, tokenizer):
    texts = [None, "", " \n", "One word", "x" * 5000, "a<|endoftext|>b", "été " * 900, "One word"]
    # Columns named like the operator's own stand in its way.
    docs = spark.createDataFrame([(i, t, "n", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, n_tokens int")
    model = bpe.load_tokenizer(tokenizer)
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs, tokenizer, chunk=700).collect()}
    assert got == {i: (len((t or "").encode()), len(model.encode(t or "", add_special_tokens=False)))
                   for i, t in enumerate(texts)}
    assert token_counts.count_tokens(docs.limit(0), tokenizer).count() == 0
