"""Near-duplicate documents by HyperMinHash sketches, confirmed on the documents' full shingle sets.

The shingles of a document are hashed into buckets; each bucket keeps its
smallest value, compressed to the count of leading zeros and the first
mantissa bits. An empty bucket borrows from the first filled one in an order of
its own. Documents that agree in all registers of a band meet in that band.
The registers give an estimate of the Jaccard similarity, corrected for
accidental agreement; only pairs that come near the threshold are confirmed.

Where documents meet, all are first compared with the one that meets most
others, which is close to what they have in common: the original of many edited
copies links them all. This leaves few documents that meet and are still in
different groups. They are compared in blocks of bounded size, each of which
counts the common shingles of its documents by one matrix product and returns
links only. Documents with equal shingle sets are joined beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from puntuale.llm.words import MULTIPLIER, WordHasher, batches, joined, mixed
from puntuale.operators.graph import connected_components
from puntuale.session import run_folder

BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Documents on each side of a block, and shingles that it compares at a time.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1024, 2048
SKETCH = "doc_id long, n_shingles long, set_id long, set_id2 long, registers binary, keys array<long>"


def shingle_sets(texts: list[str], words: int, hasher: WordHasher) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of up to 4096 texts: position of the text, ascending, and a 52-bit hash."""
    data, ends = joined(texts)
    starts, hashes = hasher.hashes(data)
    owner = np.searchsorted(ends, starts, side="right").astype(np.uint64)
    count = np.bincount(owner.astype(np.int64), minlength=len(texts))
    width = np.minimum(count, words)[owner.astype(np.int64)]
    first = np.cumsum(count) - count
    left = count[owner.astype(np.int64)] - (np.arange(len(owner)) - first[owner.astype(np.int64)])
    shingles = hashes.copy()
    for k in range(1, words):
        inside = width > k
        following = np.concatenate([hashes[k:], np.zeros(min(k, len(hashes)), dtype=np.uint64)])
        shingles = np.where(inside, mixed(shingles * MULTIPLIER + following + np.uint64(k)), shingles)
    whole = left >= width
    keys = np.unique(owner[whole] << np.uint64(52) | shingles[whole] >> np.uint64(12))
    return (keys >> np.uint64(52)).astype(np.int64), keys & np.uint64((1 << 52) - 1)


def registers(owner: np.ndarray, shingles: np.ndarray, texts: int) -> np.ndarray:
    """A row of compressed registers per text; all zero for texts without shingles."""
    value = mixed(shingles + np.uint64(1))
    bucket = (mixed(value) >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)
    empty = np.uint64(2**64 - 1)
    least = np.full(texts * REGISTERS, empty)
    np.minimum.at(least, owner * REGISTERS + bucket.astype(np.int64), value)
    least = least.reshape(texts, REGISTERS)
    filled, order = least.copy(), np.argsort(np.random.default_rng(5).random((REGISTERS, REGISTERS)), axis=1)
    row, column = np.nonzero((least == empty) & (least != empty).any(axis=1)[:, None])
    for attempt in range(REGISTERS):
        if not len(row):
            break
        lent = least[row, order[column, attempt]]
        filled[row, column] = lent
        row, column = row[lent == empty], column[lent == empty]
    mantissa, exponent = np.frexp((filled >> np.uint64(11)).astype(np.float64))
    bits = ((mantissa * 2 - 1).clip(0) * (1 << MANTISSA_BITS)).astype(np.uint16)
    zeros = (53 - exponent).astype(np.uint16)
    return np.where((least != empty).any(axis=1)[:, None], zeros << np.uint16(MANTISSA_BITS) | bits, 0).astype("<u2")


def band_keys(grid: np.ndarray) -> np.ndarray:
    """A row of BANDS keys per row of registers; equal keys mean the same band with the same registers."""
    keys = np.repeat(mixed(np.arange(BANDS, dtype=np.uint64) + np.uint64(1))[None], len(grid), axis=0)
    for k in range(ROWS):
        keys = mixed(keys * MULTIPLIER + grid.reshape(-1, BANDS, ROWS)[:, :, k])
    return keys.view(np.int64)


def text_batches(frame: pa.RecordBatch) -> Iterator[tuple[pa.Array, list[str]]]:
    """The ids and texts of a batch in parts of bounded size, so that few texts are held as Python strings."""
    done = 0
    for texts in batches(text.as_py() for text in frame.column("text")):
        yield frame.column("doc_id").slice(done, len(texts)), texts
        done += len(texts)


def sketches(documents: DataFrame, words: int) -> DataFrame:
    """Per document the number of distinct shingles, two hashes that identify the set, the registers and band keys."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for ids, texts in (part for frame in frames for part in text_batches(frame)):
            owner, shingles = shingle_sets(texts, words, hasher)
            sums = [np.zeros(len(texts), dtype=np.uint64) for _ in range(2)]
            for seed, total in zip((11, 12), sums):
                np.add.at(total, owner, mixed(shingles * np.uint64(2) + np.uint64(seed * int(MULTIPLIER) % 2**64)))
            grid = registers(owner, shingles, len(texts))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(np.bincount(owner, minlength=len(texts)).astype(np.int64)),
                 *(pa.array(total.view(np.int64)) for total in sums), pa.array([r.tobytes() for r in grid], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * BANDS), pa.array(band_keys(grid).ravel()))],
                ["doc_id", "n_shingles", "set_id", "set_id2", "registers", "keys"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SKETCH)


def full_sets(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id, shingles``: the hashes of each document's distinct shingles, ascending, 8 bytes each."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for ids, texts in (part for frame in frames for part in text_batches(frame)):
            owner, shingles = shingle_sets(texts, words, hasher)
            ends = np.cumsum(np.bincount(owner, minlength=len(texts)))[:-1]
            yield pa.RecordBatch.from_arrays([ids, pa.array([part.tobytes() for part in np.split(shingles, ends)], pa.binary())],
                                             ["doc_id", "shingles"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, shingles binary")


def accidental(n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Chance that a register of two disjoint sets of these sizes agrees."""
    zeros = np.arange(54)

    def share(n):
        per_bucket = np.maximum(1.0, n / REGISTERS)[:, None]
        return (1 - 2.0 ** -(zeros + 1)) ** per_bucket - np.where(zeros > 0, (1 - 2.0 ** -zeros), 0.0) ** per_bucket

    return (share(n_a) * share(n_b)).sum(axis=1) / (1 << MANTISSA_BITS)


def estimates(registers_a: np.ndarray, registers_b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Similarity of each row of ``a`` with the same row of ``b``, estimated from their registers."""
    chance = accidental(n_a.astype(float), n_b.astype(float))
    return ((registers_a == registers_b).mean(axis=1) - chance) / (1 - chance)


def register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype="<u2").reshape(len(column), REGISTERS)


def likely(pairs: DataFrame, least: float) -> DataFrame:
    """The pairs ``a, b`` whose registers give an estimate of at least ``least``."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            found = estimates(register_rows(frame.column("registers_a")), register_rows(frame.column("registers_b")),
                              frame.column("n_a").to_numpy(), frame.column("n_b").to_numpy())
            yield frame.select(["a", "b"]).filter(pa.array(found >= least))

    return pairs.mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets reach the similarity, in percent."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            kept = []
            for one, other in zip(frame.column("set_a"), frame.column("set_b")):
                one, other = (np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in (one, other))
                common = len(one) + len(other) - len(np.union1d(one, other))
                kept.append(100 * common >= percent * (len(one) + len(other) - common))
            yield frame.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    sides = [sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"set_{x}")) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(run, "a long, b long")


def shared_places(distinct: DataFrame) -> DataFrame:
    """``key, doc_id, n_shingles, others``: the buckets that hold several documents, a row for each of these.

    Of buckets that hold the same documents, in different bands, one is enough.
    """
    keys = distinct.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    same = ("others", "_sum", "_sum2")
    shared = keys.groupBy("key").agg((F.count(F.lit(1)) - 1).alias("others"), F.bit_xor(F.xxhash64("doc_id")).alias("_sum"),
                                     F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("_sum2")).where("others > 0")
    return keys.join(shared.groupBy(*same).agg(F.min("key").alias("key")).select("key", "others"), "key")


def pairs_with_hubs(places: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a < b`` of the document that meets most others in a bucket and each of its documents of fitting size."""
    met = places.groupBy("doc_id").agg(F.sum("others").alias("met"))
    hubs = places.join(met, "doc_id").groupBy("key").agg(F.max(F.struct("met", "doc_id", "n_shingles")).alias("_hub")).select(
        "key", F.col("_hub.doc_id").alias("hub"), F.col("_hub.n_shingles").alias("_n"))
    fits = 100 * F.least("n_shingles", "_n") >= percent * F.greatest("n_shingles", "_n")
    return places.join(hubs, "key").where((F.col("doc_id") != F.col("hub")) & fits).select(
        F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def blocks_of(places: DataFrame, groups: DataFrame) -> DataFrame:
    """``block, side, doc_id, group``: documents that share a bucket and are in different groups meet in some block.

    Each bucket is cut into parts of about BLOCK_DOCUMENTS: a large group has
    parts of its own, small groups share some. Two parts make a block, unless both
    belong to one group. So a large group with a few strangers costs as many blocks
    as it has parts.
    """
    grouped = places.join(groups, "doc_id", "left").select("key", "doc_id", F.coalesce("group", "doc_id").alias("group"))
    sizes = grouped.groupBy("key", "group").agg(F.count(F.lit(1)).alias("size"))
    small = F.when(F.col("size") < BLOCK_DOCUMENTS, F.col("size")).otherwise(0)
    mixed_buckets = sizes.groupBy("key").agg(F.count(F.lit(1)).alias("_groups"), F.sum(small).alias("_small")).where(
        "_groups > 1")

    def spread(value: str, total: str):
        return F.pmod(F.xxhash64(value), F.ceil(F.col(total) / BLOCK_DOCUMENTS))

    large = F.col("size") >= BLOCK_DOCUMENTS
    members = grouped.join(sizes.join(mixed_buckets, "key"), ["key", "group"]).select(
        "key", "doc_id", "group", F.when(large, F.col("group")).alias("owner"),
        F.when(large, F.xxhash64("group", spread("doc_id", "size"))).otherwise(spread("group", "_small")).alias("part"))
    parts = members.select("key", "part", "owner").distinct()
    left, right = (parts.select("key", F.col("part").alias(f"part_{x}"), F.col("owner").alias(f"owner_{x}")) for x in "ab")
    blocks = left.join(right, "key").where("part_a <= part_b and coalesce(owner_a <> owner_b, true)").withColumn(
        "block", F.xxhash64("key", "part_a", "part_b"))
    sides = blocks.select("block", "key", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.col("part_a").alias("part")),
        F.struct(F.lit(1).alias("side"), F.col("part_b").alias("part")))).alias("_side")).select("block", "key", "_side.*")
    return sides.join(members, ["key", "part"]).select("block", "side", "doc_id", "group")


def links_in_block(ids: np.ndarray, groups: np.ndarray, grids: np.ndarray, sets: list[np.ndarray], side: np.ndarray,
                   percent: int, least: float) -> np.ndarray:
    """Pairs (row by row) of documents of the two sides that are in different groups and reach the similarity."""
    one, other = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    sizes = np.array([len(s) for s in sets])
    agree = np.zeros((len(one), len(other)), dtype=np.float32)
    for k in range(REGISTERS):
        agree += grids[one, k][:, None] == grids[other, k][None]
    # Documents that can reach the similarity have about the same size, and so the same chance of agreement.
    chance = accidental(sizes.astype(float), sizes.astype(float))
    chance = np.minimum(chance[one][:, None], chance[other][None])
    open_pairs = (agree / REGISTERS - chance >= least * (1 - chance)) & (groups[one][:, None] != groups[other][None])
    one, other = one[open_pairs.any(axis=1)], other[open_pairs.any(axis=0)]
    if not len(one):
        return np.zeros((0, 2), dtype=np.int64)
    common = np.zeros((len(one), len(other)), dtype=np.float32)
    shingles, column = np.unique(np.concatenate([sets[k] for k in (*one, *other)]), return_inverse=True)
    row = np.repeat(np.arange(len(one) + len(other)), sizes[[*one, *other]])
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, len(shingles), BLOCK_SHINGLES):
        first, last = np.searchsorted(column, (start, start + BLOCK_SHINGLES))
        present = np.zeros((len(one) + len(other), BLOCK_SHINGLES), dtype=np.float32)
        present[row[first:last], column[first:last] - start] = 1
        common += present[:len(one)] @ present[len(one):].T
    union = sizes[one][:, None] + sizes[other][None] - common
    a, b = np.nonzero((100 * common >= percent * union) & (groups[one][:, None] != groups[other][None]))
    return np.stack([ids[one[a]], ids[other[b]]], axis=1)


def links_between_groups(blocks: DataFrame, percent: int, least: float) -> DataFrame:
    """Links ``a < b`` found in the blocks, whose rows also have ``registers`` and ``shingles``."""
    def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "group", "side")

        def found(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            block = pa.Table.from_batches(parts)
            ids, groups, side = (block.column(n).to_numpy() for n in names)
            sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in block.column("shingles")]
            links = links_in_block(ids, groups, register_rows(block.column("registers")), sets, side, percent, least)
            return pa.RecordBatch.from_arrays([pa.array(links.min(axis=1)), pa.array(links.max(axis=1))], ["a", "b"])

        current, parts = None, []
        for frame in frames:
            block = frame.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
            for start, end in zip(cuts, cuts[1:]):
                if parts and block[start] != current:
                    yield found(parts)
                    parts = []
                current = block[start]
                parts.append(frame.slice(start, end - start))
        if parts:
            yield found(parts)

    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(run, "a long, b long").distinct()


def near_groups(documents: DataFrame, words: int = 5, percent: int = 80, slack: float = 0.2,
                broadcast_ids: int = 2_000_000) -> DataFrame:
    """Per document: ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when the intersection of their sets of distinct
    ``words``-word shingles has at least ``percent`` hundredths of the union.
    ``component_id`` is the smallest id reachable over links. A text with fewer
    words is one shingle; one without words is linked with nothing. Pairs are
    confirmed when their estimate is at most ``slack`` below the threshold,
    five standard deviations. Documents without an id are in no group and are kept;
    rows that repeat an id are taken for one document. Up to ``broadcast_ids`` ids
    are sent to the texts they select; beyond that, the texts are shuffled.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-copies")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def sets_of(ids: DataFrame, name: str) -> DataFrame:
        chosen = stored(ids.distinct(), f"{name}-ids")
        if chosen.count() <= broadcast_ids:
            chosen = F.broadcast(chosen)
        return stored(full_sets(texts.join(chosen, "doc_id", "left_semi").dropDuplicates(["doc_id"]), words), f"{name}-sets")

    least = percent / 100 - slack
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(sketches(texts, words), "sketches")
    same = ["n_shingles", "set_id", "set_id2"]
    sets = stored(sketched.where("doc_id is not null and n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("first_id"), F.first("registers").alias("registers"), F.first("keys").alias("keys")), "sets")
    distinct = sets.withColumnRenamed("first_id", "doc_id")
    places = stored(shared_places(distinct), "places")

    sides = [distinct.select(F.col("doc_id").alias(x), F.col("n_shingles").alias(f"n_{x}"),
                             F.col("registers").alias(f"registers_{x}")) for x in "ab"]
    pairs = stored(likely(pairs_with_hubs(places, percent).join(sides[0], "a").join(sides[1], "b"), least), "pairs")
    paired_sets = sets_of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), "paired")
    links = stored(confirmed(pairs, paired_sets, percent), "links")
    groups = stored(_components(links), "groups")

    blocks = stored(blocks_of(places, groups), "blocks")
    filled = blocks.join(sets_of(blocks.select("doc_id"), "met"), "doc_id").join(
        distinct.select("doc_id", "registers"), "doc_id")
    more = stored(links_between_groups(filled, percent, least), "more-links")
    if not more.isEmpty():
        groups = stored(_components(links.unionByName(more)), "all-groups")
    member = sets.join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        *same, F.coalesce("group", "first_id").alias("_component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("_component", "doc_id"))
    return (sketched.select("doc_id", *same).join(member, same, "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _components(links: DataFrame) -> DataFrame:
    """``doc_id, group`` of every linked document: the smallest id that links lead to."""
    edges = links.select(F.col("b").alias("hi"), F.col("a").alias("lo")).distinct()
    nodes = edges.select(F.explode(F.array("hi", "lo")).alias("node")).distinct()
    return connected_components(nodes, edges).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
