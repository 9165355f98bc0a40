"""Product codes of embeddings, learned with exact k-means and few rescans.

Vectors are cut into equal parts, and each part is replaced by the number of the nearest
entry in the codebook of its position.  All arithmetic is on integers, so codes do not
depend on the order of rows or partitions.

A part is compared with its whole codebook only if its entry may have changed.  With each
part travels a lower bound on its distance to all other entries, and the round in which
that distance was measured.  As every round's codebook is kept, the bound is lowered by
how far the entries have really moved since then, which is never more than the sum of
their steps.  If the part's own entry is still nearer than that, it stays the nearest.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.sources.store import delete_path, materialize, write_scratch

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Rows compared with a codebook in one step.
STEP_ROWS = 20_000
# Keeps rounding errors of square roots from deciding anything.
MARGIN = 1e-6

STATE = "vec_id BIGINT, label INT, x ARRAY<INT>, code BINARY, apart BINARY, stamp BINARY, error BIGINT, rescans INT"
Batches = Iterator[pa.RecordBatch]


def component_limit(dims: int) -> int:
    """Largest component whose squared distances, summed over a vector, fit 64 bits."""
    return 1 << ((60 - max(1, dims - 1).bit_length()) // 2)


class Codebooks:
    """The codebooks of all rounds so far, as (round, part, entry, component)."""

    def __init__(self, first: np.ndarray):
        self.history = first[None].astype(np.int64)

    def add(self, books: np.ndarray) -> None:
        self.history = np.concatenate([self.history, books[None]])

    def displacements(self) -> np.ndarray:
        """How far entries other than a given one have moved at most, by (round of the
        bound, part, entry)."""
        moved = np.sqrt(((self.history - self.history[-1]).astype(np.float64) ** 2).sum(axis=3))
        others = np.repeat(moved[:, :, None, :], moved.shape[2], axis=2)
        others[:, :, np.arange(moved.shape[2]), np.arange(moved.shape[2])] = 0
        return others.max(axis=3)

    def assign(
        self, x: np.ndarray, code: np.ndarray | None = None, apart: np.ndarray | None = None, stamp: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Nearest entries of ``x`` (vector, part, component) in the newest codebooks.

        Takes and returns codes, bounds and the bounds' rounds; also returns squared
        distances, and how many parts of each vector were compared with all entries.
        """
        books, now = self.history[-1], len(self.history) - 1
        rows, parts = x.shape[:2]
        if code is None:
            code, stamp = np.zeros((rows, parts), np.uint8), np.zeros((rows, parts), np.uint8)
            apart = np.full((rows, parts), -np.inf, np.float32)
        else:
            code, apart, stamp = code.copy(), apart.copy(), stamp.copy()
        place = np.arange(parts)
        own = ((x - books[place, code]) ** 2).sum(axis=2)
        bound = apart - self.displacements()[stamp, place, code]
        unsure = np.sqrt(own.astype(np.float64)) * (1 + MARGIN) >= bound * (1 - MARGIN) - MARGIN
        for part in range(parts):
            again = np.flatnonzero(unsure[:, part])
            if len(again) == 0:
                continue
            distances = _squared_distances(x[again, part], books[part])
            nearest = distances.argmin(axis=1)
            code[again, part], own[again, part] = nearest, distances[np.arange(len(again)), nearest]
            distances[np.arange(len(again)), nearest] = np.iinfo(np.int64).max
            apart[again, part] = np.sqrt(distances.min(axis=1).astype(np.float64)) * (1 - MARGIN)
            stamp[again, part] = now
        return code, apart, stamp, own, unsure.sum(axis=1)


def _squared_distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    most = max(int(np.abs(x).max(initial=0)), int(np.abs(entries).max(initial=0)))
    if 4 * most * most * x.shape[1] < 2**53:  # exact in floating point, and much faster
        a, b = x.astype(np.float64), entries.astype(np.float64)
        return ((a**2).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b**2).sum(axis=1)).astype(np.int64)
    return ((x[:, None] - entries) ** 2).sum(axis=2)


def _assigner(books: Codebooks, parts: int) -> Callable[[Batches], Batches]:
    def column(batch: pa.RecordBatch, name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=dtype).reshape(batch.num_rows, parts)

    def binary(values: np.ndarray) -> pa.Array:
        return pa.array([row.tobytes() for row in values], pa.binary())

    def assign(batches: Batches) -> Batches:
        for whole in batches:
            for at in range(0, whole.num_rows, STEP_ROWS):
                batch = whole.slice(at, STEP_ROWS)
                x = batch.column("x").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)
                known = (column(batch, "code", np.uint8), column(batch, "apart", np.float32), column(batch, "stamp", np.uint8)) if "code" in batch.schema.names else ()
                code, apart, stamp, own, rescans = books.assign(x, *known)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(name) for name in ("vec_id", "label", "x")),
                        *map(binary, (code, apart, stamp)),
                        pa.array(own.sum(axis=1)),
                        pa.array(rescans.astype(np.int32)),
                    ],
                    names=["vec_id", "label", "x", "code", "apart", "stamp", "error", "rescans"],
                )

    return assign


def _sum_parts(parts: int, entries: int) -> Callable[[Batches], Batches]:
    """Sums and sizes of the parts of each entry, one set of rows for each task."""

    def total(batches: Batches) -> Batches:
        sums = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x = batch.column("x").flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, parts, -1)
            code = np.frombuffer(b"".join(batch.column("code").to_pylist()), dtype=np.uint8).reshape(batch.num_rows, parts)
            if sums is None:
                sums = np.zeros((parts * entries, x.shape[2] + 1), dtype=np.int64)
            slots = (np.arange(parts) * entries + code).ravel()
            order = np.argsort(slots, kind="stable")
            used, first = np.unique(slots[order], return_index=True)
            rows = np.concatenate([x.reshape(len(slots), -1), np.ones((len(slots), 1), np.int64)], axis=1)
            sums[used] += np.add.reduceat(rows[order], first)
        if sums is not None:
            slot, at = np.indices(sums.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot.ravel().astype(np.int32)), pa.array(at.ravel().astype(np.int32)), pa.array(sums.ravel())],
                names=["slot", "at", "total"],
            )

    return total


def _new_books(state: DataFrame, old: np.ndarray) -> np.ndarray:
    parts, entries, size = old.shape
    columns = "slot INT, at INT, total BIGINT"
    partial = state.select("x", "code").mapInArrow(_sum_parts(parts, entries), columns)
    # One row for each number in the codebooks, whatever the number of vectors.
    totals = partial.groupBy("slot", "at").agg(F.sum(F.col("total").cast("decimal(38, 0)")).alias("total")).collect()
    sums = {(row.slot, row.at): int(row.total) for row in totals}
    new = old.copy()
    for part in range(parts):
        for entry in range(entries):
            slot = part * entries + entry
            count = sums.get((slot, size), 0)
            if count:
                new[part, entry] = [sums[slot, at] // count for at in range(size)]
    return new


def integer_vectors(vectors: DataFrame, parts: int = PARTS, scale: int = SCALE) -> tuple[DataFrame, int]:
    """(vec_id, label, x) of the vectors without null or non-finite components, and their
    length.

    That length is the one of the vector with the smallest id; null ids come last.
    ``x`` is null for vectors of other lengths, and those without components are dropped.
    """
    values = F.col("embedding")
    # Comparisons with null are null, which `forall` would let pass.
    finite = F.forall(values, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) != float("inf")), F.lit(False)))
    usable = vectors.where(values.isNotNull() & (F.size(values) > 0) & finite)
    first = (
        usable.select("vec_id", F.size(values).alias("dims"))
        .where(F.col("dims") % parts == 0)
        .orderBy(F.asc_nulls_last("vec_id"), "dims")
        .first()
    )
    dims = first.dims if first else parts
    limit = component_limit(dims)
    scaled = F.transform(values, lambda v: F.greatest(F.least(F.floor(v.cast("double") * scale), F.lit(limit)), F.lit(-limit)).cast("int"))
    label = F.col("label").cast("int").alias("label")
    return usable.select(F.col("vec_id").cast("bigint"), label, F.when(F.size(values) == dims, scaled).alias("x")), dims


def learn_codes(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
) -> tuple[DataFrame, Codebooks]:
    """Codes of all vectors (vec_id, embedding, label), and the codebooks of all rounds.

    Components become ``floor(scale * x)``; beyond a limit of about 2^27 they stay at it.
    The first codebooks are the parts of the vectors with the smallest ids, equal ids
    ordered by their components.  The result has vec_id, label, code (bytes), error, and
    ``rescans``, the parts compared with a whole codebook in the last round.  Vectors of
    another length than the first have a null code and error.  Repeated rows count as
    often as they occur.  At most 256 entries and 255 rounds are possible.
    """
    if not (0 < entries <= 256 and 0 <= rounds <= 255):
        raise ValueError("A codebook has 1 to 256 entries and is learned in at most 255 rounds")
    integers, dims = integer_vectors(vectors, parts, scale)
    spark = vectors.sparkSession
    state, path = write_scratch(integers, "vectors")
    coded = state.where("x IS NOT NULL")
    seeds = coded.orderBy(F.asc_nulls_last("vec_id"), "x").limit(entries).collect()
    first = np.array([row.x for row in seeds], dtype=np.int64).reshape(len(seeds), parts, dims // parts)
    books = Codebooks(first.transpose(1, 0, 2))
    others = state.where("x IS NULL").selectExpr("vec_id", "label", "CAST(NULL AS BINARY) AS code", "CAST(NULL AS BIGINT) AS error", "0 AS rescans")
    if not seeds:
        return others, books
    previous = None
    for _ in range(rounds):
        coded, written = write_scratch(coded.mapInArrow(_assigner(books, parts), STATE), "vector-codes")
        if previous:
            delete_path(spark, previous)
        previous = written
        books.add(_new_books(coded, books.history[-1]))
    last = coded.mapInArrow(_assigner(books, parts), STATE).select("vec_id", "label", "code", "error", "rescans")
    result = materialize(last.unionByName(others), "final-vector-codes")
    for written in filter(None, (path, previous)):
        delete_path(spark, written)
    return result, books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add ``label_error``, the error summed over all vectors with the same label."""
    sums = codes.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return codes.join(sums, F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label")


def embedding_codes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """16-byte codes of the landed embeddings, with their errors and a digest of the
    codebooks they refer to."""
    codes, books = learn_codes(read_table(spark, landed_dir, "embeddings"))
    digest = F.sha2(F.lit(",".join(map(str, books.history[-1].ravel().tolist()))), 256)
    return with_label_errors(codes).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256")
    )
