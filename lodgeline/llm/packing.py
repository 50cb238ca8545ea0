"""Packing: concatenate all documents' tokens and cut the stream into fixed windows.

The first pass encodes every document once and stores its token ids with the number of
tokens before it in its task. Prefix sums over the tasks' totals then give each document its
place in one endless stream, and the second pass cuts documents where a window ends. Only
the last window is not full, and no task sees more than its own documents.

Very long texts are encoded whole. A null text counts as empty; every document ends with an end-of-text token, so each has at
least one token. Repeated rows are packed one after another. An empty table gives no
pieces.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeline.llm.text import read_corpus
from lodgeline.session import materialize, ship_package

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1

# The split of byte-level BPE vocabularies of this kind: contractions, words, numbers, marks, white space.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer texts are encoded in parts, cut before a space between two letters, where no token reaches across.
PART_CHARACTERS = 1_000_000
SAFE_CUT = re.compile(r"(?<=[a-zA-Z])(?= [a-zA-Z])")

STREAM = pa.schema([("task", pa.int32()), ("before", pa.int64()), ("doc_id", pa.int64()),
                    ("n_tokens", pa.int64()), ("ids", pa.binary())])


def default_tokenizer() -> str:
    """The byte-level vocabulary file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@cache
def load_encoder(tokenizer_json: str):
    """Encoder for the vocabulary of a byte-level BPE ``tokenizer.json``.

    The file writes each byte of a token as a printable character: printable Latin-1
    characters stand for themselves, the other bytes for U+0100 and up, in order.
    Ids follow the order of merges, which is all that the faster encoder needs. The file's
    added tokens, such as ``<|endoftext|>``, keep their own ids.
    """
    import tiktoken

    with open(tokenizer_json, encoding="utf-8") as file:
        content = json.loads(file.read())
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    other = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens=special)


@cache
def load_full_tokenizer(tokenizer_json: str, plain: bool):
    """The file's own library; with ``plain``, strings of added tokens are ordinary text."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_json)
    tokenizer.encode_special_tokens = plain
    return tokenizer


def _encode_part(tokenizer_json: str, text: str, plain: bool) -> list[int]:
    encoder = load_encoder(tokenizer_json)
    try:
        return encoder.encode(text, allowed_special=set() if plain else "all", disallowed_special=())
    except ValueError:  # the faster encoder gives up on very long runs of blanks
        return load_full_tokenizer(tokenizer_json, plain).encode(text, add_special_tokens=False).ids


def encode_text(tokenizer_json: str, text: str, plain: bool = False) -> list[int]:
    """Token ids of ``text``; a string of an added token becomes that token unless all is ``plain`` text."""
    ids, start = [], 0
    while len(text) - start > PART_CHARACTERS:
        cut = SAFE_CUT.search(text, start + PART_CHARACTERS)
        if not cut:
            break
        ids += _encode_part(tokenizer_json, text[start:cut.start()], plain)
        start = cut.start()
    return ids + _encode_part(tokenizer_json, text[start:] if start else text, plain)


def encode_stream(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Encode and store ``documents`` (``doc_id``, ``text``): one row each, in the order read.

    ``ids`` holds the token ids as little-endian 32-bit numbers, the end-of-document token
    included; ``before`` counts the tokens that precede the document in its ``task``.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import numpy as np
        from pyspark import TaskContext

        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                coded = [np.array([*encode_text(tokenizer_json, text or ""), END_OF_DOCUMENT], "<u4")
                         for text in part.column(1).to_pylist()]
                sizes = np.array([len(ids) for ids in coded])
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(coded), task, "int32")), pa.array(starts), part.column(0),
                     pa.array(sizes), pa.array([ids.tobytes() for ids in coded], pa.binary())], schema=STREAM)

    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return materialize(rows.mapInArrow(encode, "task int, before long, doc_id long, n_tokens long, ids binary"),
                       "token-stream")


def cut_windows(stream: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Cut an encoded stream into pieces that each lie in one window.

    One row per piece: the document, where the piece starts in it, its length and ids, the
    document's number of tokens, and the window (``sequence_id``) and place there
    (``offset``). The table of task totals has one row per task.
    """
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = (stream.groupBy("task").agg(F.sum("n_tokens").alias("total"))
             .select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base")))
    placed = (stream.join(F.broadcast(bases), "task")
              .withColumn("at", F.col("base") + F.col("before"))
              .withColumn("sequence_id", F.explode(F.expr(f"sequence(at div {window}, (at + n_tokens - 1) div {window})"))))
    start = F.greatest(F.lit(0), F.col("sequence_id") * window - F.col("at"))
    end = F.least(F.col("n_tokens"), (F.col("sequence_id") + 1) * window - F.col("at"))
    return (placed.withColumns({"start": start, "length": end - start})
            .select("doc_id", "start", "length",
                    F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
                    F.col("n_tokens").alias("doc_tokens"), "sequence_id",
                    (F.col("at") + F.col("start") - F.col("sequence_id") * window).alias("offset")))


def assemble(pieces: DataFrame) -> DataFrame:
    """``(sequence_id, ids)``: the token ids of every window, from at most one piece per token."""
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def pack(documents: DataFrame, tokenizer_json: str) -> DataFrame:
    """Pieces of all ``documents`` with the checksum of their ids in place of the ids."""
    return cut_windows(encode_stream(documents, tokenizer_json)).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every document into windows of 2048 tokens."""
    return pack(read_corpus(spark, data_dir, "documents"), default_tokenizer())
