"""Quality rules for texts, run as a cascade that stops at the first failure.

A document is kept if it passes every rule, so the order of the rules decides only what
the job costs.  A sample tells which documents each rule rejects and how long each
measure takes.  The cascade then starts with the rule that rejects most for its cost, and
goes on with the one that rejects most of what is left.  Measures shared by several rules
are paid for once, and every measure looks only at documents that are still in.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.llm.tokens import byte_slices
from gapscope.llm.words import AS_WRITTEN, hash_ranges, mix, text_bytes, word_bounds

# Documents, on average, that the order of the rules is chosen on.
SAMPLE_DOCUMENTS = 5_000
STEP_BYTES = 8 << 20
WINDOW_WORDS = 8
SYMBOLS = b"#*$%&|<>"

_STEP = np.uint64(0x9E3779B97F4A7C15)
Batches = Iterator[pa.RecordBatch]


def _byte_table(chosen: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(chosen)] = True
    return table


_IS_SYMBOL = _byte_table(SYMBOLS)
_IS_LETTER = _byte_table(bytes([*range(65, 91), *range(97, 123), *range(128, 256)]))
# UTF-8 bytes that do not begin a character.
_CONTINUES = _byte_table(bytes(range(0x80, 0xC0)))


class Texts:
    """Some texts with their words, and the measures taken of them so far."""

    def __init__(self, flat: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.flat, self.bounds, self.starts, self.ends = flat, bounds, starts, ends
        self.first_words = np.searchsorted(starts, bounds)
        self.known: dict[str, np.ndarray] = {}

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        flat, bounds = text_bytes(texts)
        return cls(flat, bounds, *word_bounds(flat, bounds))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def subset(self, rows: np.ndarray) -> Texts:
        """The texts at ``rows``, in ascending order, without splitting them again."""
        sizes = np.diff(self.bounds)
        chosen = np.zeros(len(self), dtype=bool)
        chosen[rows] = True
        bounds = np.concatenate([[0], np.cumsum(sizes[rows])])
        moved = np.zeros(len(self), dtype=np.int64)
        moved[rows] = self.bounds[rows] - bounds[:-1]
        text = np.repeat(np.arange(len(self)), np.diff(self.first_words))
        words = chosen[text]
        shift = moved[text[words]]
        part = Texts(self.flat[np.repeat(chosen, sizes)], bounds, self.starts[words] - shift, self.ends[words] - shift)
        part.known = {name: values[rows] for name, values in self.known.items()}
        return part

    def measure(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = MEASURES[name](self)
        return self.known[name]

    def count_bytes(self, counted: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(counted, dtype=np.int64)])[self.bounds])

    def per_text(self, counted: np.ndarray) -> np.ndarray:
        """Number of words of each text for which ``counted`` holds."""
        return np.diff(np.concatenate([[0], np.cumsum(counted, dtype=np.int64)])[self.first_words])


def _word_chars(texts: Texts) -> np.ndarray:
    begun = np.concatenate([[0], np.cumsum(~_CONTINUES[texts.flat], dtype=np.int64)])
    ends = np.concatenate([[0], np.cumsum(begun[texts.ends] - begun[texts.starts])])
    return np.diff(ends[texts.first_words])


def _lettered_words(texts: Texts) -> np.ndarray:
    letters = np.concatenate([[0], np.cumsum(_IS_LETTER[texts.flat], dtype=np.int64)])
    return texts.per_text(letters[texts.ends] > letters[texts.starts])


def _lines(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of every line that has a word."""
    breaks = np.flatnonzero(texts.flat == 10)
    starts = np.sort(np.concatenate([texts.bounds[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([texts.bounds[1:], breaks]), kind="stable")
    worded = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[worded], ends[worded]
    return starts, ends, np.searchsorted(texts.bounds, starts, side="right") - 1


def _repeats(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which hashes occurred earlier in the same text, and which occur there more than once."""
    _, first, inverse, counts = np.unique(
        mix(hashes + text.astype(np.uint64) * _STEP), return_index=True, return_inverse=True, return_counts=True
    )
    return first[inverse] != np.arange(len(hashes)), counts[inverse] > 1


def _repeated_lines(texts: Texts) -> np.ndarray:
    starts, ends, text = _lines(texts)
    earlier, _ = _repeats(hash_ranges(texts.flat, starts, ends, AS_WRITTEN), text)
    return np.bincount(text[earlier], minlength=len(texts))


def _repeated_words(texts: Texts) -> np.ndarray:
    words = hash_ranges(texts.flat, texts.starts, texts.ends, AS_WRITTEN)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.first_words))
    places = np.flatnonzero(text[: -WINDOW_WORDS + 1] == text[WINDOW_WORDS - 1 :])
    windows = np.zeros(len(places), dtype=np.uint64)
    for i in range(WINDOW_WORDS):
        windows = windows * _STEP + words[places + i]
        windows ^= windows >> np.uint64(29)
    _, twice = _repeats(windows, text[places])
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[places[twice]] += 1
    change[places[twice] + WINDOW_WORDS] -= 1
    return texts.per_text(np.cumsum(change[:-1]) > 0)


MEASURES: dict[str, Callable[[Texts], np.ndarray]] = {
    "n_words": lambda texts: np.diff(texts.first_words),
    "word_chars": _word_chars,
    "n_symbols": lambda texts: texts.count_bytes(_IS_SYMBOL[texts.flat]),
    "n_exclamations": lambda texts: texts.count_bytes(texts.flat == ord("!")),
    "n_lettered_words": _lettered_words,
    "n_lines": lambda texts: np.bincount(_lines(texts)[2], minlength=len(texts)),
    "n_dup_lines": _repeated_lines,
    "n_repeat_words": _repeated_words,
}


@dataclass(frozen=True)
class Rule:
    """Rejects texts for which ``rejects`` holds of the named measures."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]

    def __call__(self, texts: Texts) -> np.ndarray:
        return self.rejects(*(texts.measure(name) for name in self.measures))


DEFAULT_RULES = (
    Rule("few words", ("n_words",), lambda n: n < 20),
    Rule("repeated passages", ("n_repeat_words", "n_words"), lambda repeated, n: 100 * repeated > 30 * n),
    Rule("symbols", ("n_symbols", "n_words"), lambda symbols, n: 10 * symbols > n),
    Rule("exclamation marks", ("n_exclamations", "n_words"), lambda marks, n: 10 * marks > n),
    Rule("repeated lines", ("n_dup_lines", "n_lines"), lambda repeated, n: 2 * repeated > n),
    Rule("word length", ("word_chars", "n_words"), lambda chars, n: (chars < 3 * n) | (chars > 12 * n)),
    Rule("words without letters", ("n_lettered_words", "n_words"), lambda lettered, n: 10 * lettered < 7 * n),
)


@dataclass
class RuleStatistics:
    """What a sample says about the rules."""

    documents: int
    # Documents by the set of rules that reject them, as bits.
    rejected_by: dict[int, int]
    # Seconds for all sampled documents, by measure.
    seconds: dict[str, float]


def _observe(rules: tuple[Rule, ...]) -> Callable[[Batches], Batches]:
    def observe(batches: Batches) -> Batches:
        for batch in batches:
            for part in byte_slices(batch, 0, STEP_BYTES):
                texts = Texts.of(part.column(0))
                spent = []
                for name in MEASURES:
                    begin = time.perf_counter()
                    texts.measure(name)
                    spent.append(time.perf_counter() - begin)
                sets = sum(rule(texts).astype(np.int64) << i for i, rule in enumerate(rules))
                found, counts = np.unique(sets, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([*[None] * len(found), *MEASURES], pa.string()),
                        pa.array([*found.tolist(), *[0] * len(spent)], pa.int64()),
                        pa.array([*map(float, counts), *spent]),
                    ],
                    names=["measure", "rejected_by", "amount"],
                )

    return observe


def observe_rules(docs: DataFrame, rules: tuple[Rule, ...] = DEFAULT_RULES, sample_documents: int = SAMPLE_DOCUMENTS) -> RuleStatistics:
    """Costs and rejections of the rules on a random sample of about ``sample_documents``."""
    share = min(1.0, sample_documents / max(1, docs.count()))
    seen = docs.select("text").sample(share, seed=1).mapInArrow(_observe(rules), "measure STRING, rejected_by BIGINT, amount DOUBLE")
    # One row for each measure and each set of rules that occurs.
    rows = seen.groupBy("measure", "rejected_by").agg(F.sum("amount").alias("amount")).collect()
    sets = {row.rejected_by: int(row.amount) for row in rows if row.measure is None}
    return RuleStatistics(sum(sets.values()), sets, {row.measure: row.amount for row in rows if row.measure is not None})


def order_rules(rules: tuple[Rule, ...], statistics: RuleStatistics) -> tuple[Rule, ...]:
    """Rules by documents rejected per second, each among those that the earlier ones let
    pass; ties keep their order."""
    left, paid, order = dict(statistics.rejected_by), set(), []
    while len(order) < len(rules):
        remaining = sum(left.values()) / max(1, statistics.documents)

        def worth(i: int) -> float:
            rejected = sum(count for rejecting, count in left.items() if rejecting >> i & 1)
            cost = sum(statistics.seconds.get(name, 0.0) for name in set(rules[i].measures) - paid) * remaining
            return rejected / (cost + 1e-9)

        best = max((i for i in range(len(rules)) if rules[i] not in order), key=lambda i: (worth(i), -i))
        order.append(rules[best])
        paid.update(rules[best].measures)
        left = {rejecting: count for rejecting, count in left.items() if not rejecting >> best & 1}
    return tuple(order)


def run_cascade(texts: Texts, rules: tuple[Rule, ...], report: tuple[str, ...] = ()) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Number of the rule that rejects each text, or -1, and the ``report`` measures of all texts."""
    failed = np.full(len(texts), -1)
    measured = {name: np.full(len(texts), -1, dtype=np.int64) for name in report}
    rows, left = np.arange(len(texts)), texts

    def note(rows: np.ndarray, part: Texts) -> None:
        for name in report:
            if name in part.known:
                measured[name][rows] = part.known[name]

    for number, rule in enumerate(rules):
        if len(rows) == 0:
            break
        rejected = rule(left)
        if rejected.any():
            note(rows, left)
            failed[rows[rejected]] = number
            rows, left = rows[~rejected], left.subset(np.flatnonzero(~rejected))
    note(rows, left)
    for name in report:
        missing = np.flatnonzero(measured[name] < 0)
        if len(missing):
            measured[name][missing] = texts.subset(missing).measure(name)
    return failed, measured


def _apply(rules: tuple[Rule, ...], report: tuple[str, ...]) -> Callable[[Batches], Batches]:
    def apply(batches: Batches) -> Batches:
        names = pa.array([rule.name for rule in rules])
        for batch in batches:
            for part in byte_slices(batch, 1, STEP_BYTES):
                failed, measured = run_cascade(Texts.of(part.column(1)), rules, report)
                rejected_by = names.take(pa.array(failed, mask=failed < 0))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), rejected_by, *(pa.array(measured[name]) for name in report)],
                    names=["doc_id", "rejected_by", *report],
                )

    return apply


def apply_rules(
    docs: DataFrame,
    rules: tuple[Rule, ...] = DEFAULT_RULES,
    report: tuple[str, ...] = (),
    sample_documents: int = SAMPLE_DOCUMENTS,
) -> DataFrame:
    """(doc_id, rejected_by) of every row: the first rule of the cascade that rejects it,
    or null if it is kept; then the measures named in ``report``, taken of every row.

    A null text counts as an empty one.  Null ids and repeated rows are judged like others.
    """
    ordered = order_rules(rules, observe_rules(docs, rules, sample_documents))
    columns = ", ".join(["doc_id BIGINT, rejected_by STRING", *(f"{name} BIGINT" for name in report)])
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_apply(ordered, report), columns)


def document_quality(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Which landed documents pass the quality rules, with the figures behind the basic ones."""
    report = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = apply_rules(read_table(spark, landed_dir, "documents"), report=report)
    return judged.select(
        "doc_id",
        *report,
        F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
        "rejected_by",
    )
