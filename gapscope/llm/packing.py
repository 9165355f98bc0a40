"""Packing tokenized documents into training sequences of fixed length.

Every document is cut into full windows and one shorter tail.  Only the number of
tails of each length matters for combining them, and there are fewer lengths than a
window has tokens, so the whole collection is planned from one small histogram.  The
plan repeats a minimum-bin-slack step: starting from the longest tail left, subset
sums over the other lengths, kept as one bitset, show the fullest window that can be
made; walking the sums back gives how many tails of each length it takes.  The same
combination is used as often as the counts allow.  Tails then take their places by
their rank among those of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.llm.tokens import TextEncoder, byte_slices
from gapscope.sources.store import materialize

SEQUENCE_TOKENS = 1024
PIECES = (
    "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, ids BINARY, "
    "part INT, place BIGINT"
)
_PIECE_FIELDS = pa.schema(
    [(n, pa.int64()) for n in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")]
    + [("ids", pa.binary()), ("part", pa.int32()), ("place", pa.int64())]
)


def _cutter(
    tokenizer_file: str, window: int, end_id: int, keep_ids: bool
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer_file)
        part = TaskContext.get().partitionId()
        places: Counter[int] = Counter()  # pieces of each length so far in this partition
        for batch in batches:
            for some in byte_slices(batch, 1):
                rows = []
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1)), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for start in range(0, len(ids), window):
                        piece = ids[start : start + window].tobytes()
                        length = len(piece) // 4
                        crc, kept = zlib.crc32(piece), piece if keep_ids else None
                        rows.append((doc_id, start, length, crc, len(ids), kept, part, places[length]))
                        places[length] += 1
                columns = zip(zip(*rows, strict=True), _PIECE_FIELDS, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in columns], schema=_PIECE_FIELDS)

    return cut


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """How many tails of each length fill ``room`` tokens as closely as possible.

    ``counts[n]`` tails of length n are available.  Bit s of a bitset says that some
    choice sums to s; each length is added in powers of two of its count, and the
    bitsets before each addition let the best sum be walked back.
    """
    reachable, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in range(min(room, len(counts) - 1), 0, -1):
        left, take = min(int(counts[length]), room // length), 1
        while left:
            take = min(take, left)
            after = (reachable | (reachable << (take * length))) & mask
            if after != reachable:
                steps.append((reachable, length, take))
                reachable = after
            left -= take
            take *= 2
        if reachable >> room:
            break
    best, chosen = reachable.bit_length() - 1, Counter()
    for before, length, take in reversed(steps):
        if not before >> best & 1:
            best -= take * length
            chosen[length] += take
    return dict(chosen)


def plan_windows(counts: np.ndarray, window: int = SEQUENCE_TOKENS) -> np.ndarray:
    """Where the tails of each length go.

    ``counts[n]`` is the number of tails of length n (n < window).  Returns rows
    (length, first rank, first sequence, offset), ordered by length and rank: tails of
    that length from that rank on, up to the next row's, go to consecutive sequences
    at that offset.  Sequences are numbered from 0.
    """
    counts, used = counts.astype(np.int64), np.zeros(len(counts), dtype=np.int64)
    rows, sequence = [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        chosen = Counter(fullest(counts, window - longest))
        counts[longest] += 1
        chosen[longest] += 1
        times = min(int(counts[length]) // n for length, n in chosen.items())
        offset = 0
        for length, n in sorted(chosen.items(), reverse=True):
            for _ in range(n):
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                offset += length
            counts[length] -= n * times
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def _placer(plan: np.ndarray, sequences: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    keys = (plan[:, 0].astype(np.float64), plan[:, 1])
    by_length = {int(n): np.flatnonzero(keys[0] == n) for n in np.unique(plan[:, 0])}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = sequences + rank, np.zeros(batch.num_rows, dtype=np.int64)
            for n in np.unique(length):
                if int(n) in by_length:
                    own, here = plan[by_length[int(n)]], length == n
                    row = own[np.searchsorted(own[:, 1], rank[here], side="right") - 1]
                    sequence[here], offset[here] = row[:, 2] + rank[here] - row[:, 1], row[:, 3]
            yield pa.RecordBatch.from_arrays(
                [*(c for c, n in zip(batch.columns, batch.schema.names, strict=True) if n != "rank"), pa.array(sequence), pa.array(offset)],
                names=[*(n for n in batch.schema.names if n != "rank"), "sequence_id", "offset"],
            )

    return place


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    window: int = SEQUENCE_TOKENS,
    end_id: int = 0,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    Columns: doc_id, start (the document's ids before the piece), length, ids_crc32,
    doc_tokens, ids (little-endian unsigned 32-bit integers; null unless
    ``keep_ids``), sequence_id, offset.  Each document is its text's token ids and
    ``end_id``; a null or empty text is that id alone.  Pieces fill a sequence from
    offset 0 without gaps.  Repeated rows are packed as often as they occur.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    pieces = materialize(texts.mapInArrow(_cutter(tokenizer_file, window, end_id, keep_ids), PIECES), "pieces")
    sizes = materialize(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")), "piece-counts")
    counts = np.zeros(window + 1, dtype=np.int64)
    for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row per length
        counts[row.length] = row.n
    plan = plan_windows(counts[:window], window)
    sequences = int((plan[:, 2]).max()) if len(plan) else -1
    if len(plan):
        last = plan[plan[:, 2] == sequences][0]
        following = plan[(plan[:, 0] == last[0]) & (plan[:, 1] > last[1])][:, 1]
        sequences += int(following.min() if len(following) else counts[last[0]]) - int(last[1])
    else:
        sequences = 0
    before = F.coalesce(F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranked = pieces.join(sizes.select("length", "part", before.alias("before")), ["length", "part"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids", (F.col("before") + F.col("place")).alias("rank")
    )
    return ranked.mapInArrow(
        _placer(plan, sequences),
        "doc_id BIGINT, start BIGINT, length BIGINT, ids_crc32 BIGINT, doc_tokens BIGINT, ids BINARY, sequence_id BIGINT, offset BIGINT",
    )


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Where every piece of every document goes in sequences of 1,024 tokens."""
    docs = read_table(spark, landed_dir, "documents")
    return pack_documents(docs, default_tokenizer(), keep_ids=False).drop("ids")
