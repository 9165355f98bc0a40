"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles.  Documents with equal sets form one
class, and only classes are compared.  MinHash values in bands propose candidates.
An odd sketch, a bitmap holding the parity of the MinHash samples that fall on each
bit, estimates a candidate pair's similarity from the number of bits in which two
bitmaps differ, and discards pairs that are clearly too far apart.  The rest are
confirmed on their full shingle sets.

Groups of near copies may hold a large share of all documents, so a bucket is never
expanded into all its pairs.  Its members are first compared with its smallest
member only.  Members that this leaves in different groups are then compared inside
blocks of bounded size, first by sketch and then, where a likely partner is in the
block, on their full sets.  Only links that join two groups leave a block, so what is
passed on grows with the members and not with their pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.llm.words import hash_words, mix, shingle_hashes
from gapscope.operators.components import component_labels
from gapscope.sources.store import materialize

SAMPLES = 256
BAND_ROWS = 5
SKETCH_BITS = 512
# Accepted chance that a pair exactly at the threshold is never proposed or is
# discarded by its sketch.
MISS_CHANCE = 1e-6
# Standard deviations that correspond to it.
MISS_DEVIATIONS = 4.9
# Most members of one bucket, and about the most shingles of theirs, in one block; two
# blocks are compared with each other in one step.
BLOCK = 2048
BLOCK_SHINGLES = 4_000_000

_RNG = np.random.Generator(np.random.PCG64(77))
_FACTORS = _RNG.integers(0, 2**31, SAMPLES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RNG.integers(0, 2**32, SAMPLES, dtype=np.uint32)


def band_count(threshold: float) -> int:
    """Bands needed to propose a pair at the threshold with all but ``MISS_CHANCE``."""
    return min(SAMPLES // BAND_ROWS, math.ceil(math.log(MISS_CHANCE) / math.log(1 - threshold**BAND_ROWS)))


def most_differing_bits(threshold: float) -> int:
    """Differing sketch bits up to which a pair may still reach the threshold."""
    unequal = SAMPLES * (1 - threshold) + MISS_DEVIATIONS * math.sqrt(SAMPLES * threshold * (1 - threshold))
    flips = 2 * min(unequal, SAMPLES)
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    return math.ceil(expected + 2 * math.sqrt(expected * (1 - expected / SKETCH_BITS)))


def minhash(shingles: np.ndarray) -> np.ndarray:
    values = np.full(SAMPLES, 2**32 - 1, dtype=np.uint32)
    low = shingles.astype(np.uint32)
    for at in range(0, len(low), 4096):
        hashed = _FACTORS[:, None] * low[None, at : at + 4096] + _SHIFTS[:, None]
        np.minimum(values, hashed.min(axis=1), out=values)
    return values


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Parity bitmaps, one row of 64-bit words for each row of MinHash samples."""
    positions = mix(samples.astype(np.uint64) + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) >> np.uint64(55)
    cells = positions.astype(np.int64) + np.arange(len(samples))[:, None] * SKETCH_BITS
    parity = np.bincount(cells.ravel(), minlength=len(samples) * SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8)).view(np.int64).reshape(len(samples), SKETCH_BITS // 64)


def band_hashes(samples: np.ndarray, bands: int) -> np.ndarray:
    total = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(samples), bands))
    for row in range(BAND_ROWS):
        total = mix(total * np.uint64(0x9E3779B97F4A7C15) + samples[:, row * bands : (row + 1) * bands].astype(np.uint64))
    return total.view(np.int64)


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, max(rows.shape[1], 1), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows.ravel()))


def _signer(shingle_words: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                words, starts = hash_words(part.column(1))
                size = np.zeros(part.num_rows, dtype=np.int64)
                set_id = np.zeros((part.num_rows, 2), dtype=np.uint64)
                samples = np.empty((part.num_rows, SAMPLES), dtype=np.uint32)
                for i in range(part.num_rows):
                    shingles = shingle_hashes(words[starts[i] : starts[i + 1]], shingle_words)
                    size[i] = len(shingles)
                    set_id[i] = shingles.sum(), np.bitwise_xor.reduce(mix(shingles)) if len(shingles) else 0
                    samples[i] = minhash(shingles)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(size),
                        pa.array(set_id[:, 0].astype(np.int64)),
                        pa.array(set_id[:, 1].astype(np.int64)),
                        _lists(band_hashes(samples, bands)),
                        _lists(odd_sketches(samples)),
                    ],
                    names=["doc_id", "n_shingles", "sum_id", "xor_id", "bands", "sketch"],
                )

    return sign


SIGNATURE = (
    "doc_id BIGINT, n_shingles BIGINT, sum_id BIGINT, xor_id BIGINT, bands ARRAY<BIGINT>, sketch ARRAY<BIGINT>"
)


def _shingler(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                words, starts = hash_words(part.column(1))
                sets = [
                    shingle_hashes(words[starts[i] : starts[i + 1]], shingle_words).tobytes()
                    for i in range(part.num_rows)
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return shingle


def _confirmer(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column(2), batch.column(3), strict=True)):
                x, y = (np.frombuffer(z.as_buffer(), dtype=np.uint64) for z in (x, y))
                if len(x) < len(y):
                    x, y = y, x
                # Both are sorted and distinct: look the smaller set up in the larger.
                at = np.searchsorted(x, y)
                shared = int((x[np.minimum(at, len(x) - 1)] == y).sum())
                linked[i] = 100 * shared >= percent * (len(x) + len(y) - shared)
            yield batch.select([0, 1]).filter(pa.array(linked))

    return confirm


CELL = "bucket BIGINT, one INT, two INT, id BIGINT, label BIGINT, sketch ARRAY<BIGINT>, bands ARRAY<BIGINT>, block INT"


def _likely_partners(key: tuple, cell: pa.Table, labels: np.ndarray, most_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each row of a cell with the rows that it may be linked to and is not yet connected with.

    Rows with equal ``labels`` are connected; the caller may join labels between steps.
    """
    blocks = cell.column("block").to_numpy()
    sketch, bands = (
        cell.column(n).combine_chunks().flatten().to_numpy().reshape(len(blocks), -1) for n in ("sketch", "bands")
    )
    one, two = key[1].as_py(), key[2].as_py()
    earlier = bands[:, : int(np.flatnonzero(bands[0] == key[0].as_py())[0])]
    right = np.flatnonzero(blocks == two)
    for i in np.flatnonzero(blocks == one):
        near = right[labels[right] != labels[i]]
        if one == two:
            near = near[near > i]
        # Bits are counted unsigned: of a negative number NumPy counts those of its absolute value.
        differing = np.bitwise_count((sketch[near] ^ sketch[i]).view(np.uint64)).sum(axis=1, dtype=np.int64)
        near = near[differing <= most_bits]
        # A pair that shares several buckets is compared in the first of them alone.
        near = near[~(earlier[near] == earlier[i]).any(axis=1)]
        if len(near):
            yield int(i), near


def _with_partners(most_bits: int) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The rows of a cell that have a likely partner in it."""

    def select(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(list(batches))
        needed = np.zeros(cell.num_rows, dtype=bool)
        for i, near in _likely_partners(key, cell, cell.column("label").to_numpy(), most_bits):
            needed[i] = needed[near] = True
        yield from cell.filter(pa.array(needed)).to_batches()

    return select


def _joining_links(most_bits: int, percent: int) -> Callable[[tuple, Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links of a cell that join two groups: fewer than the cell has rows."""

    def link(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell = pa.Table.from_batches(list(batches))
        ids, labels = cell.column("id").to_numpy(), cell.column("label").to_numpy().copy()
        sets = [np.frombuffer(s.as_buffer(), dtype=np.uint64) for s in cell.column("shingles")]
        sizes = np.array([len(s) for s in sets])
        links: list[tuple[int, int]] = []
        for i, near in _likely_partners(key, cell, labels, most_bits):
            # All sets are sorted and distinct: look every partner's shingles up in this one.
            near = near[100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])]
            if not len(near):
                continue
            others = np.concatenate([sets[j] for j in near])
            found = sets[i][np.minimum(np.searchsorted(sets[i], others), sizes[i] - 1)] == others
            starts = np.concatenate([[0], np.cumsum(sizes[near])[:-1]])
            shared = np.add.reduceat(found, starts, dtype=np.int64)
            for j in near[100 * shared >= percent * (sizes[near] + sizes[i] - shared)]:
                if labels[j] != labels[i]:
                    labels[labels == labels[j]] = labels[i]
                    links.append((ids[i], ids[j]))
        if links:
            a, b = np.array(links, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    return link


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, similar_percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Two documents
    are linked when the share of shingles they have in common is at least
    ``similar_percent``.  ``component_id`` is the smallest ``doc_id`` reachable over
    links, and ``kept`` marks the document that has it.  Texts without words, null
    texts included, are linked with nothing.  Rows with a null ``doc_id`` keep a null
    component and are kept.  Repeated rows are one document in several rows.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    threshold = similar_percent / 100
    most_bits = most_differing_bits(threshold)
    signed = materialize(texts.mapInArrow(_signer(shingle_words, band_count(threshold)), SIGNATURE), "signatures")

    worded = signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = worded.groupBy("sum_id", "xor_id", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bands", "sketch"), "doc_id").alias("signature")
    )
    classes = materialize(classes.select("sum_id", "xor_id", "n_shingles", "id", "signature.*"), "classes")
    members = classes.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("shingles")
    )
    blocks = F.ceil(F.greatest(F.col("size") / BLOCK, F.col("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    shared = materialize(
        members.drop("n_shingles").join(buckets.where("size > 1").select("bucket", "first", blocks), "bucket"), "buckets"
    )

    candidates = shared.select("id").distinct()
    sets = materialize(
        texts.join(candidates.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_shingler(shingle_words), "id BIGINT, shingles BINARY"),
        "shingles",
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (
            pairs.join(sets.toDF("a", "of_a"), "a")
            .join(sets.toDF("b", "of_b"), "b")
            .select("a", "b", "of_a", "of_b")
            .mapInArrow(_confirmer(similar_percent), "a BIGINT, b BIGINT")
        )

    sketches, signatures = classes.select("id", "sketch"), classes.select("id", "sketch", "bands")
    stars = shared.where("id <> first").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    differing = F.aggregate(
        F.zip_with("of_a", "of_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n
    )
    likely = (
        stars.join(sketches.toDF("a", "of_a"), "a")
        .join(sketches.toDF("b", "of_b"), "b")
        .where(differing <= most_bits)
        .select("a", "b")
    )
    links = materialize(confirmed(likely), "star-links")

    # Members with one label are known to be connected; only others need comparing.
    labels = links.groupBy(F.col("b").alias("id")).agg(F.min("a").alias("label"))
    labels = labels.join(labels.toDF("label", "further"), "label", "left").select(
        "id", F.coalesce("further", "label").alias("label")
    )
    # Every member has been compared with its bucket's first.
    grouped = (
        shared.where("id <> first")
        .join(labels, "id", "left")
        .select("bucket", "blocks", "id", F.coalesce("label", "id").alias("label"))
    )
    mixed = grouped.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low <> high")
    cells = (
        grouped.join(mixed.select("bucket"), "bucket", "left_semi")
        .join(signatures, "id")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "bucket", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"),
            "id", "label", "sketch", "bands", "block",
        )
    )
    likely_cells = cells.groupBy("bucket", "one", "two").applyInArrow(_with_partners(most_bits), CELL)
    rest = (
        likely_cells.join(sets, "id")
        .groupBy("bucket", "one", "two")
        .applyInArrow(_joining_links(most_bits, similar_percent), "a BIGINT, b BIGINT")
    )
    components = component_labels(links.unionByName(rest))

    named = classes.join(components.toDF("id", "component"), "id", "left").select(
        "sum_id", "xor_id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "sum_id", "xor_id")
        .join(named, ["sum_id", "xor_id", "n_shingles"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_documents(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, landed_dir, "documents"), shingle_words=3, similar_percent=85)
