"""Scoring texts with an n-gram model that is too large for one machine.

The model is a backoff automaton: its states are the word sequences seen in training,
an arc reads one more word, and a failure arc drops the first word of the state at a
cost.  A text is scored in one pass from left to right, in which each word's probability
mixes the arc of the longest state with what its failure arcs give:

    P(w | state) = (1 - b) * count(state w) / count(state) + b * P(w | shorter state)

and, without a state, (count(w) + 1) / (N + V + 1) for N training tokens of V kinds.

Texts are dealt into blocks.  Each block sends its distinct n-grams, as sorted hashes
with their counts, to the ranges of the hash space.  A range adds up the counts of all
blocks and returns to each block the totals it asked for.  So a block holds exactly the
part of the automaton that its texts can reach, and no table is ever broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.llm.words import hash_words, mix
from gapscope.sources.store import materialize

ORDER = 2
# Share of a state's probability that its failure arc passes on.
BACKOFF = 0.6
BLOCK_BYTES = 8 << 20
_END = np.uint64(0x1D872B41A2B6F0E4)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the 1- to ``order``-grams that end at each token, one row per order (0
    where the text is too short), and where each text's tokens start.

    Every text ends with one end token.  Keys of single tokens are odd, others even.
    """
    words, starts = hash_words(texts)
    tokens = np.insert(words, starts[1:], _END)
    starts = starts + np.arange(len(starts))
    place = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    keys, last = np.zeros((order, len(tokens)), dtype=np.uint64), tokens
    keys[0] = tokens | np.uint64(1)
    for n in range(1, order):
        joined = np.zeros_like(tokens)
        joined[1:] = mix(last[:-1] * _STEP + tokens[1:])
        last = joined
        keys[n] = np.where(place >= n, (joined | np.uint64(1)) ^ np.uint64(1), 0)
    return keys, starts


def _planes(values: np.ndarray) -> bytes:
    """The numbers byte by byte instead of one by one: in a sorted list the leading
    bytes then repeat and compress."""
    return values.view(np.uint8).reshape(len(values), -1).T.tobytes()


def _from_planes(data: pa.Scalar, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(data.as_buffer(), dtype=np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _cuts(keys: np.ndarray, ranges: int) -> np.ndarray:
    borders = [(r << 64) // ranges for r in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(keys, np.array(borders, dtype=np.uint64)), [len(keys)]])


def _counter(order: int, ranges: int) -> Callable[[pa.Table], pa.Table]:
    def count(docs: pa.Table) -> pa.Table:
        keys, starts = ngram_keys(docs.column("text").combine_chunks(), order)
        learn = np.repeat(docs.column("learn").to_numpy(), np.diff(starts))
        distinct, place = np.unique(keys.ravel(), return_inverse=True)
        counts = np.bincount(place, weights=np.tile(learn, order), minlength=len(distinct)).astype(np.uint32)
        cuts = _cuts(distinct, ranges)
        used = [r for r in range(ranges) if cuts[r] < cuts[r + 1]]
        return pa.table(
            {
                "block": pa.array([docs.column("block")[0].as_py()] * len(used), pa.int64()),
                "range": pa.array(used, pa.int64()),
                "keys": pa.array([_planes(distinct[cuts[r] : cuts[r + 1]]) for r in used], pa.binary()),
                "counts": pa.array([_planes(counts[cuts[r] : cuts[r + 1]]) for r in used], pa.binary()),
            }
        )

    return count


def _add_up(messages: pa.Table) -> pa.Table:
    keys = [_from_planes(x, np.uint64) for x in messages.column("keys")]
    counts = np.concatenate([_from_planes(x, np.uint32) for x in messages.column("counts")])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.uint64)
    single = totals[(distinct & np.uint64(1)).astype(bool)]
    ends = np.cumsum([len(k) for k in keys])
    first = [1] + [0] * (len(keys) - 1)
    return pa.table(
        {
            "block": messages.column("block"),
            "range": messages.column("range"),
            "totals": pa.array([_planes(totals[place[e - len(k) : e]]) for k, e in zip(keys, ends, strict=True)], pa.binary()),
            "tokens": pa.array([int(single.sum()) * f for f in first], pa.int64()),
            "kinds": pa.array([int((single > 0).sum()) * f for f in first], pa.int64()),
        }
    )


def _scorer(order: int, tokens: int, kinds: int, backoff: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def score(docs: pa.Table, replies: pa.Table) -> pa.Table:
        keys, starts = ngram_keys(docs.column("text").combine_chunks(), order)
        _, place = np.unique(keys.ravel(), return_inverse=True)
        replies = replies.sort_by("range")
        totals = np.concatenate([_from_planes(x, np.uint64) for x in replies.column("totals")]).astype(np.float64)
        counts = totals[place].reshape(order, -1)
        base = (counts[0] + 1) / (tokens + kinds + 1)
        chance = base
        for n in range(1, order):
            state = np.concatenate([[0.0], counts[n - 1][:-1]])  # how often the state was left
            state[keys[n] == 0] = 0
            follows = counts[n] / np.maximum(state, 1)
            chance = np.where(state > 0, (1 - backoff) * follows + backoff * chance, chance)
        sums = [np.add.reduceat(x, starts[:-1]) for x in (np.log10(base), np.log10(chance), counts[0] > 0)]
        return pa.table(
            {
                "doc_id": docs.column("doc_id"),
                "n_tokens": pa.array(np.diff(starts)),
                "n_known": pa.array(sums[2].astype(np.int64)),
                "base_score": pa.array(sums[0]),
                "score": pa.array(sums[1]),
            }
        )

    return score


def score_texts(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """Score every text with a model of those whose ``learn`` is true.

    ``docs`` has doc_id, text and learn; other columns are ignored.  Returns doc_id,
    n_tokens, n_known (tokens that occur in training), train_tokens, base_score (the
    single-token model's log10 probability) and score (the automaton's).  A null or
    empty text is one end token.
    """
    rows = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("learn", F.lit(False)).alias("learn"),
    )
    size = rows.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(1, math.ceil(size / BLOCK_BYTES))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(blocks)))
    messages = dealt.groupBy("block").applyInArrow(
        _counter(order, 2 * blocks), "block BIGINT, range BIGINT, keys BINARY, counts BINARY"
    )
    replies = materialize(
        messages.groupBy("range").applyInArrow(
            _add_up, "block BIGINT, range BIGINT, totals BINARY, tokens BIGINT, kinds BIGINT"
        ),
        "ngram-totals",
    )
    known = replies.agg(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")).first()
    tokens, kinds = known.tokens or 0, known.kinds or 0
    scored = (
        dealt.groupBy("block")
        .cogroup(replies.select("block", "range", "totals").groupBy("block"))
        .applyInArrow(
            _scorer(order, tokens, kinds, backoff),
            "doc_id BIGINT, n_tokens BIGINT, n_known BIGINT, base_score DOUBLE, score DOUBLE",
        )
    )
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Score all documents, learning from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, landed_dir, "documents").withColumn("learn", ~held_out)
    scores = score_texts(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
