"""N-gram Jaccard join: link documents that share most of their word shingles.

Each document's set of distinct five-word shingles is hashed into groups, and the group
counts make it a point. Two sets share no more shingles than the sum of the smaller of
their counts, group by group; the same holds for a box around many points, taken at its
upper corner. That bound rules out most pairs, single or by whole boxes, and the others are
verified on the full sets.

A tree of boxes over all documents can't be dealt over tasks, so candidates first meet at a
shared shingle: sets alike enough must share one among the first quarter of their shingles
in any fixed order. Frequent shingles come last in that order, which keeps common passages
from bringing everything together. Links are found in two steps. First, at each
shingle, one member of every group is compared with one of the largest group there, a few times
with other members; that joins groups of copies without pairing their members. Then the groups that
still meet somewhere are split into small boxes, and only boxes whose bound allows a link are
opened: their members' counts are compared as arrays, and what is left is verified. No link is lost.

Words are lower-cased (A-Z). Fewer than five words count as one shingle; texts without
words, and null texts, are linked with nothing. Documents with equal sets are one point. Very long texts are read whole; an empty table gives no rows. Rows
that repeat an id with another text are compared separately and share the smaller component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgeline.llm.text import SHINGLE_WORDS, read_corpus
from lodgeline.session import materialize, ship_package

MIN_PERCENT = 75
GROUPS = 32
FINE_GROUPS = 512
LEAF_GROUPS = 128
# Shingles are kept as 40-bit hashes: two sets of 1,000 agree by chance in one of a million pairs.
HASH_BYTES = 5
# How many of the most frequent shingles are ordered last. Any order gives the same links;
# this bounds the list that every task gets.
FREQUENT = 400_000
# Occurrences within a chunk of this many shingles that make one worth counting.
CHUNK_SHINGLES, CHUNK_REPEATS = 4_000_000, 2

# How often groups are compared by one member at each shingle. That finds nearly all links; boxes find the others.
TURNS = 3
# Points in one leaf of the tree of boxes.
LEAF = 64

# Slots of the table that says which sets a verification needs.
SLOTS = 2**20


# Lower-cases A-Z and turns each kind of white space into a space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz     ")
MIX = np.uint64(0x9E3779B97F4A7C15)
# A word's hash sums, over its bytes, the byte's random number times a random odd weight of its place.
BYTE_NUMBERS = np.random.default_rng(5).integers(0, 2**64, 256, np.uint64)
BYTE_NUMBERS[ord(" ")] = 0
# Long texts are hashed in parts of so many bytes, cut between words.
PART_BYTES = 2**20


def _weights(places: np.ndarray) -> np.ndarray:
    mixed = (places.astype(np.uint64) + np.uint64(1)) * MIX
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) | np.uint64(1)


FIRST_WEIGHTS = _weights(np.arange(4096))


def _hashed(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of ``data`` and the places where they start."""
    values = np.frombuffer(data, np.uint8)
    starts = np.flatnonzero(np.diff(values != ord(" "), prepend=False, append=False))[::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts
    values, places = values[starts[0]:], starts - starts[0]
    lengths = np.diff(places, append=len(values))
    within = np.arange(len(values)) - np.repeat(places, lengths)
    weights = FIRST_WEIGHTS[within] if lengths.max() <= len(FIRST_WEIGHTS) else _weights(within)
    hashes = np.add.reduceat(BYTE_NUMBERS[values] * weights, places)
    return (hashes ^ hashes >> np.uint64(32)) * MIX, starts


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the lower-cased words of all ``texts``, in order, and each text's number of words."""
    data, start, parts, places = b" ".join(texts).translate(PLAIN), 0, [], []
    while start < len(data) or not parts:
        end = data.find(b" ", start + PART_BYTES)
        end = len(data) if end < 0 else end
        hashes, starts = _hashed(data[start:end])
        parts.append(hashes)
        places.append(starts + start)
        start = end
    ends = np.cumsum([len(text) + 1 for text in texts])
    return np.concatenate(parts), np.diff(np.searchsorted(np.concatenate(places), ends), prepend=0)


def _mixed(hashes: np.ndarray, width: int) -> np.ndarray:
    """64-bit hashes of every run of ``width`` words."""
    runs = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for place in range(width):
        runs = runs * MIX + hashes[place:place + len(runs)]
        runs ^= runs >> np.uint64(29)
    return runs


def _distinct(ordered: np.ndarray) -> np.ndarray:
    """``ordered`` without repeats; np.unique hashes instead, which takes far longer."""
    fresh = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=fresh[1:])
    return ordered[fresh]


def shingle_sets(texts: list[str | None]) -> tuple[list[np.ndarray], list[int]]:
    """For each text, the sorted distinct 40-bit hashes of its five-word shingles, and their exact number.

    The number is that of distinct 64-bit hashes: in very long texts some of the short ones coincide.
    Short texts are hashed together, up to ``PART_BYTES``: a call for each would cost more than the work.
    """
    sets, numbers, group, size = [], [], [], 0
    for at, text in enumerate(texts):
        group.append((text or "").encode())
        size += len(group[-1])
        if size < PART_BYTES and at + 1 < len(texts):
            continue
        hashes, counts = word_hashes(group)
        runs, start = _mixed(hashes, SHINGLE_WORDS), 0
        for count in counts.tolist():
            if count >= SHINGLE_WORDS:
                own = runs[start:start + count - SHINGLE_WORDS + 1]
            else:
                own = _mixed(hashes[start:start + count], count) if count else runs[:0]
            start += count
            own.sort()
            own = _distinct(own)
            numbers.append(len(own))
            sets.append(_distinct(own >> np.uint64(64 - 8 * HASH_BYTES)))
        group, size = [], 0
    return sets, numbers


def _packed(hashes: np.ndarray) -> bytes:
    return hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // HASH_BYTES, 8), np.uint8)
    wide[:, :HASH_BYTES] = np.frombuffer(data, np.uint8).reshape(-1, HASH_BYTES)
    return wide.view("<u8").ravel()


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: id, point, number of shingles, size of the packed set, its group counts, and the set."""
    from xxhash import xxh3_64_intdigest

    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            sets, numbers = shingle_sets(part.column(1).to_pylist())
            packed = [_packed(hashes) for hashes in sets]
            counts = np.concatenate([np.bincount((hashes % GROUPS).astype(int), minlength=GROUPS) for hashes in sets])
            yield pa.RecordBatch.from_arrays([
                part.column(0),
                pa.array([xxh3_64_intdigest(data) - 2**63 for data in packed], pa.int64()),
                pa.array(numbers, pa.int64()),
                pa.array([len(hashes) for hashes in sets], pa.int64()),
                pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * GROUPS, counts.astype(np.int32)),
                pa.array(packed, pa.binary())], names=["doc_id", "point", "shingles", "n", "counts", "hashes"])


def _frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles found repeatedly in a chunk of the task's documents, with their counts."""
    chunk, size = [], 0

    def counted() -> pa.RecordBatch:
        hashes, repeats = np.unique(np.concatenate(chunk or [np.zeros(0, "<u8")]), return_counts=True)
        often = repeats >= CHUNK_REPEATS
        return pa.RecordBatch.from_arrays([pa.array(hashes[often].astype(np.int64)), pa.array(repeats[often])],
                                          names=["shingle", "repeats"])

    for batch in batches:
        for data in batch.column(0):
            chunk.append(_unpacked(data.as_py()))
            size += len(chunk[-1])
            if size >= CHUNK_SHINGLES:
                yield counted()
                chunk, size = [], 0
    yield counted()


def leading_shingles(hashes: np.ndarray, frequent: np.ndarray, order: np.ndarray, min_percent: int) -> np.ndarray:
    """The first shingles of a set, one of which any set alike enough has among its own first ones.

    ``frequent`` (sorted) names shingles that come last, by ``order``; the others follow their hashes.
    """
    count = len(hashes) - -(-len(hashes) * min_percent // 100) + 1
    at = np.minimum(np.searchsorted(frequent, hashes), max(len(frequent) - 1, 0))
    often = frequent[at] == hashes if len(frequent) else np.zeros(len(hashes), bool)
    last = hashes[often][np.argsort(order[at[often]])] if often.any() else hashes[:0]
    return np.concatenate([hashes[~often], last])[:count]


def shingle_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """``(shingle, point, early)`` for the leading shingles of every point; copies may repeat a row.

    The first shingle that two sets alike enough share is ``early`` in the smaller one: both
    together bound the overlap more tightly than the larger one alone.
    """
    top = (sets.select("hashes").mapInArrow(_frequent, "shingle long, repeats long")
           .groupBy("shingle").agg(F.sum("repeats").alias("repeats"))
           .orderBy(F.desc("repeats"), "shingle").limit(FREQUENT).orderBy("shingle").toPandas())
    # Ranks, not counts: sets must agree on the order of equally frequent shingles too.
    frequent, order = top["shingle"].to_numpy(np.uint64), top["repeats"].rank(method="first").to_numpy(np.int32)

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = dict(zip(batch.column(0).to_pylist(), batch.column(1)))
            chosen = [leading_shingles(_unpacked(data.as_py()), frequent, order, min_percent) for data in distinct.values()]
            points = np.repeat(np.array(list(distinct), np.int64), [len(hashes) for hashes in chosen])
            sizes = [len(data.as_py()) // HASH_BYTES for data in distinct.values()]
            early = [np.arange(len(hashes)) <= size - -(-2 * min_percent * size // (100 + min_percent))
                     for hashes, size in zip(chosen, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(chosen).astype(np.int64)), pa.array(points),
                                              pa.array(np.concatenate(early))], names=["shingle", "point", "early"])

    return sets.select("point", "hashes").mapInArrow(lead, "shingle long, point long, early boolean")


@F.arrow_udf(T.LongType())
def shared_shingles(left: pa.Array, right: pa.Array) -> pa.Array:
    """Exact number of shingles that two packed sets have in common."""
    return pa.array([len(np.intersect1d(_unpacked(a.as_py()), _unpacked(b.as_py()), assume_unique=True))
                     for a, b in zip(left, right)], pa.int64())


def alike(shared: Column, n_left: Column, n_right: Column, min_percent: int) -> Column:
    """Whether ``shared`` of two sets' shingles are enough of all that either has."""
    return shared * 100 >= (n_left + n_right - shared) * min_percent


def packed_counts(groups: int):
    """Column function from packed sets to their counts in ``groups``, one byte each if all fit, else four."""
    @F.arrow_udf(T.BinaryType())
    def count(sets: pa.Array) -> pa.Array:
        found = [np.bincount((_unpacked(data.as_py()) % groups).astype(int), minlength=groups) for data in sets]
        return pa.array([counts.astype("u1" if counts.max() < 256 else "<u4").tobytes() for counts in found], pa.binary())

    return count


def _counts(data: bytes, groups: int) -> np.ndarray:
    return np.frombuffer(data, "u1" if len(data) == groups else "<u4")


@F.arrow_udf(T.LongType())
def summed_minima(left: pa.Array, right: pa.Array) -> pa.Array:
    """Most shingles that two sets can share, given their fine counts."""
    return pa.array([int(np.minimum(_counts(a.as_py(), FINE_GROUPS), _counts(b.as_py(), FINE_GROUPS)).sum(dtype=np.int64))
                     for a, b in zip(left, right)], pa.int64())


def verify(pairs: DataFrame, sets: DataFrame, owners: DataFrame, min_percent: int) -> DataFrame:
    """Those ``pairs`` of points (``a``, ``b``) that are alike, with the smallest ids of their documents.

    Pairs pass the bound of their group counts, then that of finer counts, and are then
    compared on their full sets, so that few sets have to be brought together.
    """
    for side in ("a", "b"):
        owner = owners.select(F.col("point").alias(side), F.col("doc_id").alias(f"doc_{side}"),
                              F.col("n").alias(f"n_{side}"), F.col("counts").alias(f"counts_{side}"))
        pairs = pairs.join(owner, side)
    bound = F.aggregate(F.zip_with("counts_a", "counts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda total, low: total + low)
    pairs = materialize(pairs.filter(alike(bound, F.col("n_a"), F.col("n_b"), min_percent))
                        .drop("counts_a", "counts_b"), "candidates")
    for content, most_shared in ((packed_counts(FINE_GROUPS)("hashes"), summed_minima), (F.col("hashes"), shared_shingles)):
        # Most sets have no candidate and needn't be shuffled: a small table of slots, of fixed size,
        # holds the remainders of all points wanted.
        slot = F.pmod("point", F.lit(SLOTS))
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("point")).select(slot.alias("slot")).distinct()
        needed = sets.join(F.broadcast(wanted), slot == F.col("slot"), "left_semi")
        compared = pairs
        for side in ("a", "b"):
            compared = compared.join(needed.select(F.col("point").alias(side), F.col("doc_id").alias(f"doc_{side}"),
                                                   content.alias(f"content_{side}")), [side, f"doc_{side}"])
        shared = most_shared(F.col("content_a"), F.col("content_b"))
        pairs = materialize(compared.select(*pairs.columns, shared.alias("shared"))
                            .filter(alike(F.col("shared"), F.col("n_a"), F.col("n_b"), min_percent))
                            .select(*pairs.columns), "links")
    return pairs.select("a", "b", "doc_a", "doc_b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(point, component)`` for every point of ``links`` (``a``, ``b``): the smallest point it reaches.

    Points take the smallest label around them and then that label's own label, so paths
    shorten by half each time; labels are stored after each step.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "neighbours")
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("point"), F.least("a", "low").alias("component")), "labels")
    while True:
        around = (both.join(labels.select(F.col("point").alias("b"), "component"), "b")
                  .groupBy(F.col("a").alias("point")).agg(F.min("component").alias("low")))
        lower = labels.join(around, "point").select("point", F.col("component").alias("old"), F.least("component", "low").alias("low"))
        jump = labels.select(F.col("point").alias("low"), F.col("component").alias("next"))
        stepped = materialize(lower.join(jump, "low", "left")
                              .select("point", "old", F.least("low", "next").alias("component")), "labels")
        labels = stepped.select("point", "component")
        if stepped.filter("old != component").isEmpty():
            return labels


def met_representatives(met: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """Pairs (``a``, ``b``) of one member of each group and one of the largest group, at every shingle.

    ``labels`` holds the group of every point. Members are drawn anew for each shingle and ``turn``, so a small
    group gets to know many members of a large one, while the large one isn't paired member by member.
    """
    draw = F.xxhash64("point", "shingle", F.lit(turn))
    groups = (met.select("shingle", "point").join(labels, "point").groupBy("shingle", "component")
              .agg(F.count(F.lit(1)).alias("members"), F.min_by("point", draw).alias("point")))
    largest = groups.groupBy("shingle").agg(F.max(F.struct("members", "component", "point")).alias("largest"))
    return (groups.join(largest, "shingle").filter("component != largest.component")
            .select(F.least("point", "largest.point").alias("a"), F.greatest("point", "largest.point").alias("b")).distinct())


def leaves(grouped: DataFrame) -> DataFrame:
    """Boxes of at most about ``LEAF`` points of one group: their members and the box around them."""
    sizes = grouped.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / LEAF).alias("parts"))
    return (grouped.join(sizes, "component")
            .withColumn("leaf", F.struct("component", F.pmod(F.xxhash64("point"), F.col("parts")).alias("part")))
            .select("leaf", "point", "n", "counts"))


@F.arrow_udf(T.ArrayType(T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])))
def possible_pairs(left: pa.Array, right: pa.Array, min_percent: pa.Array) -> pa.Array:
    """Pairs of members of two leaves whose counts allow them to be alike."""
    # Large leaves come up again and again; their first point tells which one it is.
    known: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def members(leaf: pa.Scalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = leaf.values
        points = rows.field("point").to_numpy()
        if points[0] not in known:
            counts = np.array([_counts(data.as_py(), LEAF_GROUPS) for data in rows.field("packed")])
            known[points[0]] = points, rows.field("n").to_numpy(), counts
        return known[points[0]]

    found = []
    for a, b, percent in zip(left, right, min_percent.to_pylist()):
        (points_a, n_a, counts_a), (points_b, n_b, counts_b) = sorted((members(a), members(b)), key=lambda leaf: len(leaf[0]))
        pairs = []
        for point, n, counts in zip(points_a.tolist(), n_a, counts_a):
            most = np.minimum(counts, counts_b).sum(axis=1, dtype=np.int64)
            others = points_b[most * 100 >= (n + n_b - most) * percent].tolist()
            pairs += [(min(point, other), max(point, other)) for other in others]
        found.append(pairs)
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def close_leaves(met: DataFrame, grouped: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) of points in different groups that may be alike, found by boxes first."""
    split = materialize(leaves(grouped), "leaves")
    boxes = split.groupBy("leaf").agg(
        F.min("n").alias("smallest"), F.array(*[F.max(F.get("counts", F.lit(i))) for i in range(GROUPS)]).alias("corner"))
    places = materialize(met.join(split.select("point", "leaf", "n"), "point").groupBy("shingle", "leaf")
                         .agg(F.max("early").alias("early"), F.min("n").alias("low"), F.max("n").alias("high")), "places")
    others = places.select("shingle", *[F.col(name).alias(f"other_{name}") for name in ("leaf", "early", "low", "high")])
    # A set is like another only if neither is much smaller, which the members at a shingle tell at once.
    pairs = (places.join(others, "shingle")
             .filter("leaf.component < other_leaf.component and (early or other_early)")
             .filter((F.col("high") * 100 >= F.col("other_low") * min_percent) & (F.col("other_high") * 100 >= F.col("low") * min_percent))
             .select("leaf", F.col("other_leaf").alias("other")).distinct())
    for side in ("leaf", "other"):
        pairs = pairs.join(boxes.select(F.col("leaf").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in ("smallest", "corner")]), side)
    reach = F.aggregate(F.zip_with("corner_leaf", "corner_other", lambda x, y: F.least(x, y)), F.lit(0), lambda total, low: total + low)
    near = materialize(pairs.filter(alike(reach, F.col("smallest_leaf"), F.col("smallest_other"), min_percent))
                       .select("leaf", "other"), "close-leaves")
    wanted = near.select("leaf").union(near.select("other")).distinct()
    # Copies share a point; one of them gives its counts.
    counted = (sets.join(split.join(wanted, "leaf", "left_semi").select("leaf", "point"), "point").groupBy("leaf", "point")
               .agg(F.first(F.struct("n", "hashes")).alias("first")))
    inside = materialize(counted.select("leaf", "point", "first.n", packed_counts(LEAF_GROUPS)("first.hashes").alias("packed")).groupBy("leaf")
                         .agg(F.collect_list(F.struct("point", "n", "packed")).alias("members")), "members")
    for side in ("leaf", "other"):
        near = near.join(inside.select(F.col("leaf").alias(side), F.col("members").alias(f"in_{side}")), side)
    return near.select(F.inline(possible_pairs("in_leaf", "in_other", F.lit(min_percent))))


def similar_groups(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``(doc_id, point, n, component)``: component is the smallest id reachable by links."""
    ship_package(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = materialize(rows.mapInArrow(_sets, "doc_id long, point long, shingles long, n long, counts array<int>, hashes binary"),
                       "shingle-sets")
    filled = sets.filter("n > 0")
    members = sets.select("doc_id", "point", F.col("shingles").alias("n"))
    owners = filled.groupBy("point").agg(F.min(F.struct("doc_id", "n", "counts")).alias("owner")).select("point", "owner.*")

    index = shingle_index(filled, min_percent)
    meeting = (index.groupBy("shingle").agg(F.min("point").alias("low"), F.max("point").alias("high"))
               .filter("low != high").select("shingle"))
    met = materialize(index.join(meeting, "shingle").distinct(), "shared-shingles")
    # Only points that meet another can have links.
    labels = met.select("point", F.col("point").alias("component")).distinct()
    tested = links = None
    for turn in range(TURNS):
        pairs = met_representatives(met, labels, turn)
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "tested")
        fresh = verify(pairs, sets, owners, min_percent)
        tested = pairs if tested is None else tested.union(pairs)
        links = fresh if links is None else links.union(fresh)
        labels = materialize(labels.select("point").join(components(links), "point", "left")
                             .select("point", F.coalesce("component", "point").alias("component")), "labels")

    grouped = owners.join(labels, "point").select("point", "component", "n", "counts")
    more = verify(close_leaves(met, grouped, filled, min_percent).join(tested, ["a", "b"], "left_anti"), sets, owners, min_percent)

    # Labelled by their smallest ids, large groups needn't be brought together to find theirs.
    linked = links.union(more).select(*[F.struct(F.col(f"doc_{side}").alias("doc_id"), F.col(side).alias("point")).alias(side)
                                        for side in ("a", "b")])
    smallest = components(linked).select("point.point", F.col("component.doc_id").alias("component"))
    found = owners.select("point", "doc_id").join(smallest, "point", "left").select(
        "point", F.coalesce("component", "doc_id").alias("component"))
    return members.join(found, "point", "left").select("doc_id", "point", "n", F.coalesce("component", "doc_id").alias("component"))


def keep_one(documents: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """``documents`` with one of each group of similar ones: the one with the smallest id."""
    groups = similar_groups(documents, min_percent)
    others = groups.groupBy("doc_id").agg(F.min("component").alias("component")).filter("component != doc_id")
    return documents.alias("all").join(others.alias("others"), F.col("all.doc_id") == F.col("others.doc_id"), "left_anti")


def group_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of shingles and component of every document."""
    return similar_groups(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))
