"""Compact document fingerprints by one-permutation MinHash.

Each word shingle is hashed once.  The leading bits of a hash choose one of 256 bins
and each bin keeps its smallest hash, so the hashes only need sorting.  Texts with few
shingles leave bins empty; every such bin borrows from other bins in an order that is
the same for all texts (optimal densification), which keeps the chance that two texts
agree in a bin equal to their similarity.  Of each bin only the four low-order bits are
stored, as one hexadecimal digit, and the comparison corrects for digits that agree by
chance.  Everything is a built-in column expression.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.neighbours import with_next_row
from gapscope.llm.tables import read_table

BIN_BITS = 8
BINS = 1 << BIN_BITS
DIGIT_BITS = 4
SHINGLE_WORDS = 5
_REST = 64 - BIN_BITS
_LOW = (1 << _REST) - 1


def _borrowing_steps(seed: int = 11) -> list[list[int]]:
    """For each step the bin that each empty bin looks at.  As that bin may have
    borrowed before, the bins searched double with each step; steps are added until
    every bin is sure to find any filled one.  In each step every bin is looked at
    once, so filled bins lend about equally often."""
    rng, steps = random.Random(seed), []
    searched = [1 << i for i in range(BINS)]
    while any(s != (1 << BINS) - 1 for s in searched):
        looks_at = rng.sample(range(BINS), BINS)
        searched = [s | searched[j] for s, j in zip(searched, looks_at, strict=True)]
        steps.append(looks_at)
    return steps


BORROWING = _borrowing_steps()


def with_digits(rows: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: the 256 stored digits of column ``text``, or no digits at all for a
    text without words (null and empty texts included).

    Words are lower-cased runs of characters other than ASCII white space; a text
    shorter than a shingle counts as one shingle.
    """
    step, words, hashes = f"_{out}_step", F.col(f"_{out}_words"), F.col(f"_{out}_hashes")
    trimmed = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\x0b\x0c\r"))
    # One marker per bin, the bin's largest value: it is the smallest where nothing else is.
    markers = [((b << _REST) | _LOW) for b in range(-BINS // 2, BINS // 2)]
    rows = rows.withColumn(f"_{out}_words", F.transform(F.split(trimmed, "[ \\t-\\r]+"), lambda w: F.xxhash64(w)))
    shingles = F.when(
        F.size(words) >= SHINGLE_WORDS,
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
            lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))),
        ),
    ).otherwise(F.array(F.xxhash64(words)))
    rows = rows.withColumn(f"_{out}_hashes", F.sort_array(F.concat(shingles, F.lit(markers))))
    least = F.filter(
        hashes, lambda x, i: (i == 0) | (F.shiftright(x, _REST) != F.shiftright(F.get(hashes, i - 1), _REST))
    )
    digits = F.transform(
        least, lambda x: F.when(x.bitwiseAND(_LOW) == _LOW, -1).otherwise(x.bitwiseAND(2**DIGIT_BITS - 1).cast("int"))
    )
    has_words = F.length(trimmed) > 0
    rows = rows.withColumn(step, F.when(has_words, digits).otherwise(F.array().cast("array<int>")))
    for looks_at in BORROWING:
        now = F.col(step)
        borrowed = F.zip_with(now, F.lit(looks_at), lambda x, j: F.when(x < 0, F.get(now, j)).otherwise(x))
        rows = rows.withColumn(step, F.when(F.array_contains(now, -1), borrowed).otherwise(now))
    return rows.withColumn(out, F.col(step)).drop(step, f"_{out}_words", f"_{out}_hashes")


def packed(digits: str) -> Column:
    """The stored form: one hexadecimal digit per bin; empty for a text without words."""
    return F.lower(F.array_join(F.transform(digits, lambda x: F.hex(x)), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles of two texts, from their digits (0 to 1).
    Two texts without words are alike; one without words is unlike any other."""
    by_chance = 2.0**-DIGIT_BITS
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    corrected = F.greatest(F.lit(0.0), (equal / BINS - by_chance) / (1 - by_chance))
    return F.when((F.size(a) > 0) & (F.size(b) > 0), corrected).otherwise((F.size(a) == F.size(b)).cast("double"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts, of an edited copy of each, and their likeness.

    The edited copy replaces the last third of a text by the beginning of the next
    document's, in descending order of ``doc_id`` (the first follows the last).
    ``near_edited`` compares a text with its edited copy, ``near_next`` with the next
    document.  Null texts are empty.  Columns other than doc_id and text are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next_row(with_digits(texts, "text", "digits"), "doc_id", ["text", "digits"], "next")
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next.text", F.lit(1), cut))
    both = with_digits(paired.withColumn("edited", edited), "edited", "edited_digits")
    return both.select(
        "doc_id",
        n.cast("bigint").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        packed("digits").alias("fingerprint"),
        packed("edited_digits").alias("edited_fingerprint"),
        likeness(F.col("digits"), F.col("edited_digits")).alias("near_edited"),
        likeness(F.col("digits"), F.col("next.digits")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Fingerprint every document and test the fingerprints on edited copies."""
    return fingerprint_edits(read_table(spark, landed_dir, "documents"))
