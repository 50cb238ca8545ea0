"""SentencePiece encoding and decoding with the ``tokenizers`` library.

The model file is a protobuf; this module reads the few fields it needs and rebuilds the
same tokenizer: normaliser, the marker for spaces, unigram scores or the merges that a BPE
model's scores stand for, and byte fallback for characters outside the vocabulary.

Null and empty texts have no ids. Long texts are encoded whole. Ids leave Python a few texts at a time, so
memory follows the longest text and not the number of rows that Spark hands over at once.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.llm.text import read_corpus
from lodgeline.session import ship_package

SPACE = "▁"
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
# Field numbers of the model file.
PIECES, TRAINER, NORMALISER = 1, 2, 3
PIECE_TEXT, PIECE_SCORE, PIECE_TYPE = 1, 2, 3
MODEL_TYPE, BYTE_FALLBACK, UNK_ID = 3, 35, 40
CHARACTER_MAP, ADD_PREFIX, REMOVE_EXTRA = 2, 3, 4
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED = 1, 2, 4

# Texts handed to the library at once, in characters.
BATCH_CHARACTERS = 100_000


def default_model() -> str:
    """The SentencePiece model file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """``(number, value)`` of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        length = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, message[at:at + length]
        at += length


@cache
def load_tokenizer(model_file: str):
    """Rebuild the tokenizer of a SentencePiece model file."""
    # Spark keeps every core busy with a task of its own; threads of the library would only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Regex, Tokenizer, decoders, models, normalizers

    with open(model_file, "rb") as file:
        content = list(_fields(file.read()))
    trainer = dict(_fields(next(value for number, value in content if number == TRAINER)))
    rules = dict(_fields(next(value for number, value in content if number == NORMALISER)))
    pieces = []
    for number, value in content:
        if number == PIECES:
            piece = dict(_fields(value))
            score = struct.unpack("<f", piece.get(PIECE_SCORE, bytes(4)))[0]
            pieces.append((piece[PIECE_TEXT].decode(), score, piece.get(PIECE_TYPE, NORMAL)))
    unknown = next(i for i, piece in enumerate(pieces) if piece[2] == UNKNOWN)
    fallback = bool(trainer.get(BYTE_FALLBACK, 0))

    if trainer.get(MODEL_TYPE, UNIGRAM) == UNIGRAM:
        model = models.Unigram([(text, score) for text, score, _ in pieces], unknown, fallback)
    else:
        # A pair merges into the piece it spells, the highest score first.
        usable = {text: score for text, score, kind in pieces if kind in (NORMAL, USER_DEFINED)}
        ids = {text: i for i, (text, _, _) in enumerate(pieces)}
        # Of equal scores, the pair with the longer left part goes first, so that a run grows from its start.
        merges = [(-score, -cut, ids[text], text[:cut], text[cut:])
                  for text, score in usable.items() for cut in range(1, len(text))
                  if text[:cut] in usable and text[cut:] in usable]
        # Texts are merged whole and seldom repeat, so a cache of merged words would only cost time.
        model = models.BPE(ids, [merge[3:] for merge in sorted(merges)], cache_capacity=0,
                           unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback)
    tokenizer = Tokenizer(model)

    steps = [normalizers.Precompiled(rules[CHARACTER_MAP])] if rules.get(CHARACTER_MAP) else []
    if rules.get(REMOVE_EXTRA, 1):
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if rules.get(ADD_PREFIX, 1) else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    tokenizer.decoder = decoders.Sequence([
        decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), decoders.Strip(" ", 1, 0)])
    return tokenizer


def _batches(columns: Iterator[pa.Array]) -> Iterator[list[str]]:
    """The texts of all ``columns`` in order, few enough at a time to be encoded together; null is empty."""
    batch, size = [], 0
    for text in (value.as_py() or "" for column in columns for value in column):
        if batch and size + len(text) > BATCH_CHARACTERS:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def encoder(model_file: str):
    """Column function from a text to its token ids."""
    @F.arrow_udf(T.ArrayType(T.IntegerType()))
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(model_file)
        for batch in _batches(columns):
            yield pa.array([found.ids for found in tokenizer.encode_batch_fast(batch, add_special_tokens=False)],
                           pa.list_(pa.int32()))

    return encode


def _id_lists(ids: pa.Array) -> Iterator[list[int]]:
    """Rows of an array of ids as lists; a null row is an empty list."""
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
    return (values[start:end].tolist() for start, end in zip(ends, ends[1:]))


def decoder(model_file: str):
    """Column function from token ids to the text they stand for."""
    @F.arrow_udf(T.StringType())
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([decode_ids(model_file, row) for row in _id_lists(ids)], pa.string())

    return decode


@cache
def _spellings(model_file: str) -> tuple[list[str], frozenset[int]]:
    """The text of each piece, and the ids of bytes above 127, which the decoder must put together."""
    tokenizer = load_tokenizer(model_file)
    pieces = [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())]
    values = {i: int(found[1], 16) for i, piece in enumerate(pieces) if (found := BYTE_PIECE.fullmatch(piece))}
    return ([chr(values[i]) if i in values else piece.replace(SPACE, " ") for i, piece in enumerate(pieces)],
            frozenset(i for i, value in values.items() if value > 127))


def decode_ids(model_file: str, ids: list[int]) -> str:
    """The text that ``ids`` stand for; pieces are joined directly where no character is spread over bytes."""
    spellings, high_bytes = _spellings(model_file)
    if high_bytes.isdisjoint(ids):
        return "".join(map(spellings.__getitem__, ids)).removeprefix(" ")
    return load_tokenizer(model_file).decode(ids, skip_special_tokens=False)


VERIFIED = T.StructType([T.StructField("ids", T.ArrayType(T.IntegerType())),
                         T.StructField("round_trip", T.BooleanType()), T.StructField("parity", T.BooleanType())])


def verified_encoder(model_file: str):
    """Column function from a text to its ``ids`` and two checks on them.

    ``round_trip`` says whether decoding gives the text back, ``parity`` whether the original
    library encodes the text alike. One function does all, so each text is encoded once.
    """
    @F.arrow_udf(VERIFIED)
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer, original = load_tokenizer(model_file), load_original(model_file)
        for batch in _batches(columns):
            found = [row.ids for row in tokenizer.encode_batch_fast(batch, add_special_tokens=False)]
            yield pa.StructArray.from_arrays(
                [pa.array([np.array(row, np.int32) for row in found], pa.list_(pa.int32())),
                 pa.array([decode_ids(model_file, row) == text for row, text in zip(found, batch)], pa.bool_()),
                 pa.array([original.encode(text) == row for text, row in zip(batch, found)], pa.bool_())],
                names=["ids", "round_trip", "parity"])

    return encode


@cache
def load_original(model_file: str):
    """The model file's own library."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model_file)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, with the checks of :func:`verified_encoder`."""
    ship_package(spark)
    encode = verified_encoder(default_model())
    encoded = read_corpus(spark, data_dir, "documents").select("doc_id", encode(F.col("text")).alias("found"))
    return encoded.select("doc_id", F.size("found.ids").cast("long").alias("n_tokens"), "found.ids",
                          "found.round_trip", "found.parity")
