"""BPE encoding through a table of distinct words, and decoding.

White space separates words for the tokenizer as well, so a text's ids are its
words' ids in order.  Texts are dealt into blocks; each block sends its
distinct words to the parts of the word table, where each word of the corpus is
encoded once, and puts the returned ids in place of its words.  Decoding looks
every id up in the vocabulary's pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.llm import texts
from contrail.llm.blocks import blocks_for, by_number, by_row, from_bytes, pack, table, to_bytes

BLOCK_BYTES = 16 << 20
_WORDS = [("part", pa.int32()), ("block", pa.int32()), ("words", pa.binary())]
_IDS = [("block", pa.int32()), ("part", pa.int32()), ("ids", pa.binary())]


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, to be sent to the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=1)
def load_tokenizer(text: str):
    """The tokenizer of a file's text; a worker process keeps the one it used last."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
    from tokenizers import Tokenizer

    out = Tokenizer.from_str(text)
    out.no_truncation()
    out.no_padding()
    return out


def _split(column: pa.ChunkedArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for _, _, data, offsets in texts.chunks(column):
        starts, ends, first = texts.words(data, offsets)
        yield data, starts, ends, first, texts.span_hashes(texts.running_sums(data), starts, ends)


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
           carry: Sequence[str] = (), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Token ids of every text, as the tokenizer gives them without added special tokens.

    ``tokenizer`` is the text of a tokenizer file whose pre-tokenizer never
    joins across white space.  Returns the id, the columns in ``carry`` and
    ``ids``.  Null and empty texts have no ids; repeated rows are encoded like
    any others.
    """
    blocks = blocks_for(docs, text_col, block_bytes)
    rest = [docs[c] for c in carry]
    text = F.col(text_col).cast("string")
    source = docs.select(F.xxhash64(F.col(id_col), F.octet_length(text)).alias("key"), F.col(id_col).alias("id"),
                         text.alias("text"), (F.struct(*rest) if rest else F.lit(0)).alias("rest"))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split(held: pa.Table) -> pa.Table:
        block, seen, found = held.column("block")[0].as_py(), np.zeros(0, np.uint64), []
        for data, starts, ends, _, hashes in _split(from_bytes(held.column("rows").to_pylist()).column("text")):
            new, at = np.unique(hashes, return_index=True)
            fresh = ~texts.among(new, seen)
            raw = data.tobytes()
            found.append((new[fresh], pa.array([raw[a:b] for a, b in zip(starts[at[fresh]], ends[at[fresh]])],
                                               pa.binary())))
            seen = texts.distinct(seen, new)
        hashes = np.concatenate([h for h, _ in found] or [seen])
        order = np.argsort(hashes)
        words = pa.concat_arrays([pa.array([], pa.binary()), *(w for _, w in found)]).take(pa.array(order))
        return table(_WORDS, [(part, block, to_bytes(pa.table({"word": words.take(pa.array(at))})))
                              for part, at in by_number((hashes[order] % np.uint64(blocks)).astype(np.int64))])

    def look_up(asked: pa.Table) -> pa.Table:
        lists = [from_bytes([w]).column("word") for w in asked.column("words").to_pylist()]
        coded = pa.chunked_array([c for x in lists for c in x.chunks], pa.binary()).combine_chunks().dictionary_encode()
        if isinstance(coded, pa.ChunkedArray):
            coded = coded.combine_chunks()
        model, ids = load_tokenizer(shared.value), [pa.array([], pa.list_(pa.int32()))]
        words = coded.dictionary.cast(pa.string())
        for i in range(0, len(words), 10_000):
            coded_words = model.encode_batch_fast(words[i:i + 10_000].to_pylist(), add_special_tokens=False)
            ids.append(pa.array([x.ids for x in coded_words], pa.list_(pa.int32())))
        ids, out, start = pa.concat_arrays(ids), [], 0
        for block, part, words in zip(asked.column("block").to_pylist(), asked.column("part").to_pylist(), lists):
            mine = ids.take(coded.indices[start:start + len(words)])
            out.append((block, part, to_bytes(pa.table({"ids": mine}))))
            start += len(words)
        return table(_IDS, out)

    def put_back(held: pa.Table, answers: pa.Table) -> pa.Table:
        rows = from_bytes(held.column("rows").to_pylist())
        split_texts = [(first, hashes) for *_, first, hashes in _split(rows.column("text"))]
        rows = rows.drop_columns("text")
        known = texts.distinct(*(texts.distinct(h) for _, h in split_texts))
        sizes, begin = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        tokens, total = [np.zeros(0, np.int32)], 0
        places = dict(by_number((known % np.uint64(blocks)).astype(np.int64)))
        for part, packed in zip(answers.column("part").to_pylist(), answers.column("ids").to_pylist()):
            ids = from_bytes([packed]).column("ids").combine_chunks()
            n = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sizes[places[part]], begin[places[part]] = n, total + np.cumsum(n) - n
            tokens.append(ids.flatten().to_numpy())
            total += n.sum()
        tokens, out = np.concatenate(tokens), []
        for first, hashes in split_texts:
            word = np.searchsorted(known, hashes)
            n = sizes[word]
            ends = np.concatenate([[0], np.cumsum(n)])
            at = np.repeat(begin[word] - ends[:-1], n) + np.arange(ends[-1])
            out.append(pa.ListArray.from_arrays(pa.array(ends[first], pa.int32()), pa.array(tokens[at])))
        return pa.table({"id": rows.column("id"), "rest": rows.column("rest"),
                         "ids": pa.chunked_array(out, pa.list_(pa.int32()))})

    held = pack(source, by_row(blocks)).groupBy("block")
    answers = (held.applyInArrow(split, "part int, block int, words binary").groupBy("part")
               .applyInArrow(look_up, "block int, part int, ids binary"))
    schema = T.StructType([source.schema["id"], source.schema["rest"],
                           T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return (held.cogroup(answers.groupBy("block")).applyInArrow(put_back, schema)
            .select(F.col("id").alias(id_col), *(F.col(f"rest.`{c}`").alias(c) for c in carry), "ids"))


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", name: str = "decoded") -> DataFrame:
    """Add the text that the ids stand for: their pieces, joined by spaces.

    For tokenizers without a decoder step of their own.  No ids give an empty
    text.  The vocabulary has a fixed size and is sent to every task.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    place = encoded.columns.index(ids_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_tokenizer(shared.value)
        pieces = pa.array([model.id_to_token(i) or "" for i in range(model.get_vocab_size())], pa.large_string())
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                ids = part.column(place)
                ends = np.concatenate([[0], np.cumsum(pc.fill_null(ids.value_lengths(), 0).to_numpy(zero_copy_only=False))])
                words = pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pieces.take(ids.flatten()))
                joined = pc.binary_join(words, pa.scalar(" ", pa.large_string())).cast(pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, joined], [*part.schema.names, name])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField(name, T.StringType())]))
