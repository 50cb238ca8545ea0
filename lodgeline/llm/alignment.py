"""Cross-tokenizer alignment: which tokens of one vocabulary stand for which of another.

Two tokenizers cut the same bytes at different places. Where tokens of both end together, the
text can be cut into groups; a group holds the fewest tokens of either side that spell the same
bytes. Shared ends are found by divide and conquer: bisecting locates one near the middle of
an interval, both halves are cut again, and intervals without one are groups. The intervals of
all documents in a batch are cut level by level, so that every step is an array operation.

A link joins the last tokens of a group, one of each side. How often a pair is linked in the
whole corpus tells which token of the other vocabulary usually stands in for a token. One of two
linked tokens spells the end of the other, so the number of pairs has a bound set by the
two vocabularies alone (the summed lengths of their tokens), whatever the size of the corpus;
the counts are therefore small enough for every task.

Null and empty texts have no tokens, nor have texts that one of the tokenizers changes (their
tokens don't spell the text). Repeated rows are aligned and counted each. An empty table gives
no rows. Very long texts are aligned whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeline.llm.packing import default_tokenizer, encode_text, load_encoder
from lodgeline.llm.pieces import BYTE_PIECE, SPACE, default_model, load_original
from lodgeline.llm.text import read_corpus
from lodgeline.session import materialize, ship_package

ALIGNED = "doc_id long, a_ids array<int>, b_ids array<int>, a_sizes array<int>, b_sizes array<int>"
# Texts are aligned together up to so many characters; links are counted in chunks of so many.
BATCH_CHARACTERS = 1_000_000
CHUNK_LINKS = 2_000_000
# Aligned documents taken up at once.
ROWS = 500
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


@cache
def _spellings(tokenizer_json: str, model_file: str) -> tuple[list[bytes], list[bytes], np.ndarray, np.ndarray]:
    """The bytes of every token of both vocabularies, and their lengths."""
    encoder, original = load_encoder(tokenizer_json), load_original(model_file)
    a = [encoder.decode_single_token_bytes(i) for i in range(encoder.n_vocab)]
    pieces = [original.id_to_piece(i) for i in range(original.get_piece_size())]
    b = [bytes([int(found[1], 16)]) if (found := BYTE_PIECE.fullmatch(piece)) else piece.replace(SPACE, " ").encode()
         for piece in pieces]
    return a, b, np.array([len(token) for token in a]), np.array([len(token) for token in b])


def _leap(ends: np.ndarray, others: np.ndarray, at: np.ndarray, side: str) -> tuple[np.ndarray, np.ndarray]:
    """The nearest shared end from each place ``at`` of ``ends`` on (side left) or back (side right).

    Bisecting finds the nearest end of the other side, then the nearest of this side to that,
    and so on until both agree.
    """
    back = 1 if side == "right" else 0
    at, other = at.copy(), np.searchsorted(others, ends[at], side) - back
    apart = np.flatnonzero(others[other] != ends[at])
    while len(apart):
        at[apart] = np.searchsorted(ends, others[other[apart]], side) - back
        other[apart] = np.searchsorted(others, ends[at[apart]], side) - back
        apart = apart[others[other[apart]] != ends[at[apart]]]
    return at, other


def shared_ends(a: np.ndarray, b: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of all values in both, which are increasing and start with 0.

    ``borders`` are values known to be in both, the first and last included: the intervals to start from.
    """
    found_a, found_b = [np.searchsorted(a, borders)], [np.searchsorted(b, borders)]
    intervals = np.stack([found_a[0][:-1], found_a[0][1:], found_b[0][:-1], found_b[0][1:]])
    while intervals.size:
        low_a, high_a, low_b, high_b = intervals = intervals[:, (np.diff(intervals[:2], axis=0)[0] > 1)
                                                             & (np.diff(intervals[2:], axis=0)[0] > 1)]
        middle = (low_a + high_a) // 2
        cut_a, cut_b = _leap(a, b, middle, "left")
        missed = np.flatnonzero(cut_a == high_a)
        cut_a[missed], cut_b[missed] = _leap(a, b, middle[missed] - 1, "right")
        cut = cut_a > low_a
        found_a.append(cut_a[cut])
        found_b.append(cut_b[cut])
        # Right of a cut found backwards from the middle there is no other.
        after = cut.copy()
        after[missed] = False
        intervals = np.concatenate([np.stack([low_a, cut_a, low_b, cut_b])[:, cut],
                                    np.stack([cut_a, high_a, cut_b, high_b])[:, after]], axis=1)
    return np.sort(np.concatenate(found_a)), np.sort(np.concatenate(found_b))


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), values.astype(np.int32))


def align_texts(texts: list[str | None], tokenizer_json: str, model_file: str) -> list[pa.Array]:
    """For each text the ids of both vocabularies and, group by group, how many of each belong together.

    The first tokenizer gets a space before each text, which the second adds by itself.
    """
    original = load_original(model_file)
    spell_a, spell_b, length_a, length_b = _spellings(tokenizer_json, model_file)
    ids_a, ids_b = [], []
    for text, ids in zip(texts, original.encode([text or "" for text in texts], num_threads=1)):
        spaced = " " + (text or "")
        own, spelled = encode_text(tokenizer_json, spaced, plain=True) if text else [], spaced.encode()
        usable = text and b"".join(map(spell_a.__getitem__, own)) == spelled == b"".join(map(spell_b.__getitem__, ids))
        ids_a.append(np.array(own if usable else [], np.int64))
        ids_b.append(np.array(ids if usable else [], np.int64))
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in (ids_a, ids_b))
    all_a, all_b = np.concatenate(ids_a), np.concatenate(ids_b)
    ends_a, ends_b = (np.concatenate([[0], np.cumsum(sizes)]) for sizes in (length_a[all_a], length_b[all_b]))
    last = np.concatenate([[0], np.cumsum(n_a)])
    cuts_a, cuts_b = shared_ends(ends_a, ends_b, np.unique(ends_a[last]))
    groups = np.diff(np.searchsorted(cuts_a, last))
    return [_lists(all_a, n_a), _lists(all_b, n_b), _lists(np.diff(cuts_a), groups), _lists(np.diff(cuts_b), groups)]


def align(documents: DataFrame, tokenizer_json: str, model_file: str) -> DataFrame:
    """Align all ``documents`` (``doc_id``, ``text``): ids of both sides and the sizes of their groups.

    Group ``i`` holds the next ``a_sizes[i]`` of ``a_ids`` and the next ``b_sizes[i]`` of ``b_ids``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, start, size = batch.column(1).to_pylist(), 0, 0
            for at, text in enumerate(texts):
                size += len(text or "")
                if size >= BATCH_CHARACTERS or at + 1 == len(texts):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, at + 1 - start), *align_texts(texts[start:at + 1], tokenizer_json, model_file)],
                        names=["doc_id", "a_ids", "b_ids", "a_sizes", "b_sizes"])
                    start, size = at + 1, 0

    ship_package(documents.sparkSession)
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, ALIGNED)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(at, ROWS) for batch in batches for at in range(0, batch.num_rows, ROWS))


def _flat(batch: pa.RecordBatch, name: str) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column, and where each row's start (and the last ends)."""
    column = batch.column(batch.schema.get_field_index(name))
    offsets = column.offsets.to_numpy().astype(np.int64)
    return column.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]].astype(np.int64), offsets - offsets[0]


def _linked(batch: pa.RecordBatch) -> np.ndarray:
    """One number for each group: the pair of its last tokens, the second side's id in the upper half."""
    (a, _), (b, _), (a_sizes, _), (b_sizes, _) = (_flat(batch, name) for name in ("a_ids", "b_ids", "a_sizes", "b_sizes"))
    return b[np.cumsum(b_sizes) - 1] << 32 | a[np.cumsum(a_sizes) - 1]


def link_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, links)``: how often each pair of ids is linked in all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0

        def counted() -> pa.RecordBatch:
            pairs, links = np.unique(np.concatenate(chunk or [np.zeros(0, np.int64)]), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(links)], names=["pair", "links"])

        for batch in _parts(batches):
            chunk.append(_linked(batch))
            size += len(chunk[-1])
            if size >= CHUNK_LINKS:
                yield counted()
                chunk, size = [], 0
        yield counted()

    return aligned.mapInArrow(count, "pair long, links long").groupBy("pair").agg(F.sum("links").alias("links"))


def _written(sides: list[tuple[np.ndarray, np.ndarray, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Decimal ids with the mark after each, as fixed-width bytes, and their places: both sides' groups take turns."""
    (a, a_sizes, _), (b, b_sizes, _) = sides
    group_a, group_b = (np.repeat(np.arange(len(sizes)), sizes) for sizes in (a_sizes, b_sizes))
    places = np.concatenate([np.arange(len(a)) + (np.cumsum(b_sizes) - b_sizes)[group_a],
                             np.arange(len(b)) + np.cumsum(a_sizes)[group_b]])
    tokens = []
    for ids, sizes, mark in sides:
        size = 1 << int(ids.max(initial=0)).bit_length()
        inner, last = _decimals(size, ","), _decimals(size, mark)
        written = inner[ids]
        ends = np.cumsum(sizes) - 1
        written[ends] = last[ids[ends]]
        tokens.append(written)
    return np.concatenate(tokens), places


@cache
def _decimals(size: int, mark: str) -> np.ndarray:
    """The first ``size`` numbers in decimal digits, each followed by ``mark``, in equal width."""
    return np.array([f"{number}{mark}".encode() for number in range(size)])


def describe(aligned: DataFrame) -> DataFrame:
    """Per document: numbers of tokens, groups and links, how usual its links are, and a hash of its groups.

    ``n_best`` counts links whose pair is the most frequent of all with the same id of the second side.
    """
    counts = link_counts(aligned).orderBy("pair").toPandas()
    pairs, links = counts["pair"].to_numpy(np.int64), counts["links"].to_numpy(np.int64)
    best = links == counts.groupby(pairs >> 32)["links"].transform("max").to_numpy(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            (a, from_a), (b, from_b) = _flat(batch, "a_ids"), _flat(batch, "b_ids")
            (a_sizes, groups), (b_sizes, _) = _flat(batch, "a_sizes"), _flat(batch, "b_sizes")
            at = np.searchsorted(pairs, _linked(batch))
            sums = [np.diff(np.concatenate([[0], np.cumsum(values[at])])[groups]) for values in (best, links)]
            tokens, places = _written([(a, a_sizes, "|"), (b, b_sizes, ";")])
            ordered = np.empty_like(tokens)
            ordered[places] = tokens
            hashes = [hashlib.sha256(ordered[start:end].tobytes().replace(b"\0", b"")[:-1]).hexdigest() if end > start else ""
                      for start, end in zip(from_a + from_b, (from_a + from_b)[1:])]
            sizes = [np.diff(from_a), np.diff(from_b), np.diff(groups), np.diff(groups), *sums]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(values.astype(np.int64)) for values in sizes], pa.array(hashes, pa.string())],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return aligned.mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                   "count_sum long, groups_sha256 string")


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """While this holds, Spark hands tasks so many rows at once: aligned documents are lists of thousands of numbers."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def align_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the byte-level and the SentencePiece tokens of every document."""
    documents = read_corpus(spark, data_dir, "documents")
    with batches_of(spark, ROWS):
        aligned = materialize(align(documents, default_tokenizer(), default_model()), "alignment")
        return materialize(describe(aligned), "alignment-report")
