"""Collocations: phrases of a few words that occur together far more often than apart.

Phrase counts are those of a suffix tree over all texts that is cut off after the
longest phrase.  The tree is partitioned by the first words of its suffixes:

1. All words are counted.  A word whose suffixes are too many for one group is extended
   by a second word, and so on until every prefix is small enough or as long as the
   longest phrase.  One pass finds the large prefixes of all lengths: it adds up only
   those that are frequent in a step, as a prefix rare in every step is rare in all.
2. Small prefixes are dealt to groups that fit in a task's memory.  Large ones are counted
   as a whole in groups of their own.
3. Each group's suffixes are sorted, which lays out its subtree; the count of a node is
   the total of the leaves below it.

No phrase is more frequent than its words, so suffixes end before the first word below
the least count.  A bitmap of fixed size tells such words apart; where two words share a
bit, a suffix is only longer than it need be.  Counts never depend on it.

Null texts have no words, and rows without a language belong to ``und``.  Repeated rows
count as often as they occur.
"""

from __future__ import annotations

import contextlib
import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.llm.tokens import byte_slices
from gapscope.llm.words import hash_ranges, lower_ranges, mix, text_bytes, word_bounds
from gapscope.sources.store import materialize

MIN_COUNT = 100
MAX_WORDS = 5
PHRASES_PER_LANGUAGE = 2_000
# Suffixes that a group is meant to hold: about 80 MB while it is sorted.
GROUP_SUFFIXES = 300_000
# A prefix with more than this share of a group is split by its next word.
PREFIX_SHARE = 0.5
# Text bytes handled in one step.
STEP_BYTES = 2 << 20
# The bitmap of frequent words has 2^26 bits (8 MB) at every size of the corpus.
FILTER_SLOT_BITS = 20
# Of the most frequent words, at most so many travel as 3-byte codes; rarer ones as 8-byte ids.
CODED_WORDS = 1 << 20
NOT_CODED = 0xFFFFFF

PIECE_ENDS = b".,;:!?\x0a\x0b\x0c\x0d"
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(PIECE_ENDS)] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[list(b" \t")] = False
_STEP = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterator[pa.RecordBatch]


class WordRuns:
    """The words of a batch of (lang, text) rows, in order."""

    def __init__(self, batch: pa.RecordBatch):
        self.flat, bounds = text_bytes(batch.column(1))
        self.starts, self.ends = word_bounds(self.flat, bounds, _IN_WORD)
        first = np.searchsorted(self.starts, bounds)
        langs = batch.column(0).dictionary_encode()
        self.langs = langs.dictionary.to_pylist()
        seeds = [int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little") for lang in self.langs]
        self.lang = np.repeat(langs.indices.to_numpy(), np.diff(first))
        # The language is part of a word's id, so phrases never mix languages.
        ids = mix(hash_ranges(self.flat, self.starts, self.ends) ^ np.array([*seeds, 0], dtype=np.uint64)[self.lang])
        self.ids = np.maximum(ids, np.uint64(1))  # 0 stands for "no word"
        passed = np.zeros(len(self.flat) + 1, dtype=np.int32)
        np.cumsum(_ENDS_PIECE[self.flat], out=passed[1:])
        # Whether the next word belongs to the same piece.
        self.joined = np.zeros(len(self.ids), dtype=bool)
        self.joined[:-1] = passed[self.starts[1:]] == passed[self.ends[:-1]]
        self.joined[first[(first > 0) & (first <= len(self.ids))] - 1] = False

    def suffixes(self, frequent: np.ndarray, size: int) -> np.ndarray:
        """One row per word: the word and those after it, zeros beyond its suffix."""
        known = (frequent[self.ids >> np.uint64(64 - FILTER_SLOT_BITS)] >> _filter_bit(self.ids)) & np.uint64(1)
        words = np.where(known == 1, self.ids, np.uint64(0))
        rows = np.zeros((len(words), size), dtype=np.uint64)
        rows[:, 0] = words
        for i in range(1, min(size, len(words))):
            goes_on = self.joined[i - 1 : len(words) - 1] & (rows[: len(words) - i, i - 1] != 0)
            rows[: len(words) - i, i] = np.where(goes_on, words[i:], 0)
        return rows


def _filter_bit(ids: np.ndarray) -> np.ndarray:
    return (ids >> np.uint64(64 - FILTER_SLOT_BITS - 6)) & np.uint64(63)


def _extend(prefixes: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(prefixes * _STEP + words)


def _contains(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    if len(ordered) == 0:
        return np.zeros(len(values), dtype=bool)
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _id_lists(rows: np.ndarray) -> pa.ListArray:
    filled = rows != 0
    offsets = np.concatenate([[0], np.cumsum(filled.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(rows[filled].view(np.int64)))


def _binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _joined_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8)


class WordCodes:
    """Short codes of the commonest words, so that suffixes take little room on their way."""

    def __init__(self, common: np.ndarray):
        self.common = np.sort(common)

    def pack(self, rows: np.ndarray, counts: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
        """One record for each group with all its suffixes: their lengths, word codes and
        counts, and the ids of the words that have no code.  ``groups`` is in order."""
        filled = rows != 0
        words = rows[filled]
        places = np.searchsorted(self.common, words)
        coded = np.append(self.common, np.uint64(0))[places] == words
        codes = np.where(coded, places, NOT_CODED).astype(">u4")
        lengths = filled.sum(axis=1)
        cuts = np.append(np.flatnonzero(np.diff(groups, prepend=-1)), len(groups))
        word_cuts = np.concatenate([[0], np.cumsum(lengths)])[cuts]
        rare_cuts = np.concatenate([[0], np.cumsum(~coded)])[word_cuts].astype(np.int32)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(groups[cuts[:-1]]),
                _binaries(lengths.astype(np.uint8), cuts),
                _binaries(codes.view(np.uint8).reshape(-1, 4)[:, 1:], 3 * word_cuts),
                pa.ListArray.from_arrays(pa.array(rare_cuts), pa.array(words[~coded].view(np.int64))),
                _binaries(counts.astype("<i8"), 8 * cuts),
            ],
            names=["group", "lengths", "codes", "rare", "counts"],
        )

    def unpack(self, packed: pa.Table, max_words: int) -> tuple[np.ndarray, np.ndarray]:
        """All suffixes and their counts."""
        lengths = _joined_bytes(packed["lengths"])
        codes = _joined_bytes(packed["codes"]).reshape(-1, 3).astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])
        words = np.append(self.common, np.uint64(0))[np.minimum(codes, len(self.common))]
        words[codes == NOT_CODED] = packed["rare"].combine_chunks().flatten().to_numpy().view(np.uint64)
        rows = np.zeros((len(lengths), max_words), dtype=np.uint64)
        rows[np.arange(max_words) < lengths[:, None]] = words
        return rows, _joined_bytes(packed["counts"]).view("<i8")


PACKED = "group BIGINT, lengths BINARY, codes BINARY, rare ARRAY<BIGINT>, counts BINARY"


def _common_words(frequent: DataFrame) -> np.ndarray:
    """Ids of the commonest words: all above a power of two that leaves no more than ``CODED_WORDS``."""
    power = F.floor(F.log2("n")).cast("int")
    sizes = frequent.groupBy(power.alias("power")).count().collect()
    least, left = 64, CODED_WORDS
    for size in sorted(sizes, reverse=True):
        left -= size["count"]
        if left < 0:
            break
        least = size["power"]
    return frequent.where(power >= least).select("id").toArrow()["id"].to_numpy().view(np.uint64)


def _count_words(batches: Batches) -> Batches:
    for batch in batches:
        for part in byte_slices(batch, 1, STEP_BYTES):
            runs = WordRuns(part)
            ids, first, counts = np.unique(runs.ids, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*runs.langs, ""]).take(pa.array(runs.lang[first])),
                    lower_ranges(runs.flat, runs.starts[first], runs.ends[first]),
                    pa.array(ids.view(np.int64)),
                    pa.array(counts),
                ],
                names=["lang", "word", "id", "n"],
            )


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, id, n) of every word; the ids of a word differ between languages."""
    counted = _texts(docs).mapInArrow(_count_words, "lang STRING, word STRING, id BIGINT, n BIGINT")
    return counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text IS NOT NULL").select(F.coalesce(F.col("lang"), F.lit("und")).alias("lang"), "text")


def _frequent_bits(frequent: DataFrame) -> np.ndarray:
    slot = F.shiftrightunsigned("id", 64 - FILTER_SLOT_BITS)
    bit = F.shiftrightunsigned("id", 64 - FILTER_SLOT_BITS - 6).bitwiseAND(F.lit(63)).cast("int")
    masks = frequent.select(slot.alias("slot"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("mask"))
    found = masks.groupBy("slot").agg(F.bit_or("mask").alias("mask")).toArrow()
    bits = np.zeros(1 << FILTER_SLOT_BITS, dtype=np.uint64)
    bits[found["slot"].to_numpy()] = found["mask"].to_numpy().view(np.uint64)
    return bits


def _find_large(frequent: np.ndarray, words: np.ndarray, share: float, max_words: int) -> Callable[[Batches], Batches]:
    """Counts of prefixes made of large ``words``, from the steps in which they begin at more
    than ``share`` of the words.  So no count falls short by more than that share of all words."""

    def find(batches: Batches) -> Batches:
        for batch in batches:
            for part in byte_slices(batch, 1, STEP_BYTES):
                rows = WordRuns(part).suffixes(frequent, max_words)
                least = share * len(rows)
                is_large = _contains(words, rows[:, 0])
                rows = rows[:-1][is_large[:-1] & is_large[1:]]
                prefixes = rows[:, 0]
                for size in range(2, max_words + 1):
                    longer = rows[:, size - 1] != 0
                    rows, prefixes = rows[longer], _extend(prefixes[longer], rows[longer, size - 1])
                    found, place, counts = np.unique(prefixes, return_inverse=True, return_counts=True)
                    kept = counts > least
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(kept.sum(), size)), pa.array(found[kept].view(np.int64)), pa.array(counts[kept])],
                        names=["size", "prefix", "n"],
                    )
                    rows, prefixes = rows[kept[place]], prefixes[kept[place]]

    return find


def _large_prefixes(
    texts: DataFrame, frequent: np.ndarray, words: np.ndarray, limit: int, total: int, max_words: int
) -> list[np.ndarray]:
    """Prefixes of each length that begin more than ``limit`` of all ``total`` words, and some
    that begin more than half as many; ``words`` are those of one word."""
    if not len(words):
        return [words] * max_words
    found = texts.mapInArrow(_find_large(frequent, words, limit / 2 / total, max_words), "size BIGINT, prefix BIGINT, n BIGINT")
    sums = found.groupBy("size", "prefix").agg(F.sum("n").alias("n")).where(F.col("n") > limit / 2).toArrow()
    sizes, prefixes = sums["size"].to_numpy(), sums["prefix"].to_numpy().view(np.uint64)
    return [words, *(np.sort(prefixes[sizes == size]) for size in range(2, max_words + 1))]


def _distinct(prefixes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each distinct prefix is first ``chosen``, and how often it is."""
    places = np.flatnonzero(chosen)
    _, first, counts = np.unique(prefixes[places], return_index=True, return_counts=True)
    return places[first], counts


def _deal_suffixes(
    frequent: np.ndarray, large: list[np.ndarray], codes: WordCodes, groups: int, max_words: int
) -> Callable[[Batches], Batches]:
    """Distinct suffixes of each step with their counts, dealt to groups by their
    shortest prefix that is not large.  Large prefixes of each length have further groups."""

    def deal(batches: Batches) -> Batches:
        for batch in batches:
            for part in byte_slices(batch, 1, STEP_BYTES):
                rows = WordRuns(part).suffixes(frequent, max_words)
                rows = rows[rows[:, 1] != 0]
                prefixes, route = rows[:, 0], np.zeros(len(rows), dtype=np.uint64)
                dealt = []
                for size in range(1, max_words + 1):
                    filled = rows[:, size - 1] != 0
                    is_large = filled & _contains(large[size - 1], prefixes)
                    if size > 1 and is_large.any():
                        chosen, counts = _distinct(prefixes, is_large)
                        whole = np.where(np.arange(max_words) < size, rows[chosen], 0)
                        dealt.append((whole, counts, prefixes[chosen] % np.uint64(groups) + np.uint64(groups * (size - 1))))
                    route = np.where((route == 0) & filled & ~is_large, prefixes, route)
                    if size < max_words:
                        prefixes = _extend(prefixes, rows[:, size])
                # Suffixes that are large prefixes themselves are counted with those.
                chosen, counts = _distinct(prefixes, route != 0)
                dealt.append((rows[chosen], counts, route[chosen] % np.uint64(groups)))
                suffixes, counts, group = map(np.concatenate, zip(*dealt, strict=True))
                # Alike suffixes side by side compress better on their way.
                order = np.lexsort((suffixes[:, 1], suffixes[:, 0], group))
                yield codes.pack(suffixes[order], counts[order], group[order].astype(np.int64))

    return deal


def _subtree_counts(codes: WordCodes, min_count: int, max_words: int) -> Callable[[pa.Table], pa.Table]:
    def count(suffixes: pa.Table) -> pa.Table:
        rows, leaves = codes.unpack(suffixes, max_words)
        order = np.lexsort(rows.T[::-1])
        rows, leaves = rows[order], leaves[order]
        ids, totals = [], []
        new_node = np.ones(len(rows), dtype=bool)
        new_node[1:] = rows[1:, 0] != rows[:-1, 0]
        for depth in range(2, max_words + 1):
            new_node[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
            nodes = np.flatnonzero(new_node)
            total = np.add.reduceat(leaves, nodes)
            found = (total >= min_count) & (rows[nodes, depth - 1] != 0)
            kept = np.zeros((found.sum(), max_words), dtype=np.uint64)
            kept[:, :depth] = rows[nodes[found], :depth]
            ids.append(kept)
            totals.append(total[found])
        return pa.table({"ids": _id_lists(np.concatenate(ids)), "n": np.concatenate(totals)})

    return count


def count_phrases(
    docs: DataFrame,
    words: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """(ids, n) of every phrase of 2 to ``max_words`` words that occurs at least
    ``min_count`` times; ``words`` is the stored result of :func:`count_words`."""
    texts = _texts(docs)
    frequent = words.where(F.col("n") >= min_count)
    bits, codes = _frequent_bits(frequent), WordCodes(_common_words(frequent))
    limit = max(1, int(group_suffixes * PREFIX_SHARE))
    large_words = np.sort(frequent.where(F.col("n") > limit).select("id").toArrow()["id"].to_numpy().view(np.uint64))
    sums = words.agg(F.sum("n").alias("all"), F.sum(F.when(F.col("n") >= min_count, F.col("n"))).alias("frequent")).first()
    large = _large_prefixes(texts, bits, large_words, limit, sums["all"], max_words)
    groups = 1 + 2 * (sums["frequent"] or 0) // group_suffixes
    nodes = (
        texts.mapInArrow(_deal_suffixes(bits, large, codes, groups, max_words), PACKED)
        .groupBy("group")
        .applyInArrow(_subtree_counts(codes, min_count, max_words), "ids ARRAY<BIGINT>, n BIGINT")
    )
    # A large prefix was counted whole, and in parts by the groups of its suffixes.
    return nodes.groupBy("ids").agg(F.max("n").alias("n"))


def score_phrases(phrases: DataFrame, words: DataFrame, totals: DataFrame, covered_percent: int = 100) -> DataFrame:
    """(lang, ids, a, l, r, n, score) of the phrases not covered by a longer one.

    ``words`` needs the phrases' words only; ``totals`` has the word total of each language.

    ``score`` is 1000 times how much more often the two parts of a phrase stand together
    than chance would have it, at the cut where this is least.  A phrase is covered if
    one longer by a word has ``covered_percent`` of its occurrences or more.
    """
    counts = phrases.unionByName(words.select(F.array("id").alias("ids"), "n"))
    longer = phrases.where(F.size("ids") > 2)
    parts = F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)")))
    covering = longer.select(parts.alias("ids"), F.col("n").alias("_longer")).groupBy("ids").agg(F.max("_longer").alias("_longer"))
    kept = phrases.join(covering, "ids", "left").where(
        F.col("_longer").isNull() | (F.col("_longer") * 100 < F.col("n") * covered_percent)
    )
    cuts = (
        kept.select("ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k"))
        .withColumn("_left", F.expr("slice(ids, 1, k)"))
        .withColumn("_right", F.expr("slice(ids, k + 1, size(ids))"))
        .join(counts.select(F.col("ids").alias("_left"), F.col("n").alias("l")), "_left")
        .join(counts.select(F.col("ids").alias("_right"), F.col("n").alias("r")), "_right")
        .withColumn("_first", F.col("ids")[0])
        .join(words.select(F.col("id").alias("_first"), "lang"), "_first")
        .join(totals, "lang")
    )
    exact = "CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(17, 0)) * CAST(n AS DECIMAL(17, 0))"
    score = F.expr(f"({exact}) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    lowest = cuts.groupBy("lang", "ids").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r", "n")).alias("cut")
    )
    return lowest.select("lang", "ids", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def top_phrases(scored: DataFrame, words: DataFrame, per_language: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The best phrases of each language, spelled out; ties go to the more frequent
    phrase and then by the bytes of the phrase."""
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    near = scored.withColumn("_rank", F.rank().over(best)).where(F.col("_rank") <= per_language)
    spelled = (
        near.select("*", F.posexplode("ids").alias("_at", "id"))
        .join(words.select("id", "word"), "id")
        .groupBy("lang", "ids", "a", "l", "r", "n", "score")
        .agg(F.array_sort(F.collect_list(F.struct("_at", "word"))).alias("_words"))
        .withColumn("phrase", F.array_join("_words.word", " "))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        spelled.withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= per_language)
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


@contextlib.contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python in small batches, so that few texts are in memory at a time."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def mine_phrases(
    docs: DataFrame,
    min_count: int = MIN_COUNT,
    max_words: int = MAX_WORDS,
    per_language: int = PHRASES_PER_LANGUAGE,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """The best collocations of each language in ``docs`` (text, lang)."""
    with _small_batches(docs.sparkSession):
        words = materialize(count_words(docs), "words")
        phrases = materialize(count_phrases(docs, words, min_count, max_words, group_suffixes), "phrases")
    frequent = words.where(F.col("n") >= min_count)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return top_phrases(score_phrases(phrases, frequent, totals), frequent, per_language)


def collocations(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The 2,000 best collocations of each language in the landed documents."""
    return mine_phrases(read_table(spark, landed_dir, "documents"))
