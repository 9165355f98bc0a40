"""Toxic documents and the sentences that make them so.

Labels say only whether a whole document is toxic.  Multiple-instance learning
treats a document as a bag of sentences: each sentence gets a probability from its
words, and the document is toxic if any sentence is (noisy-or).  Training adjusts the
word weights so that these document probabilities fit the labels, after which the
sentence probabilities point to the offending places.  Sentences without telling words
keep a small probability each, for insults that training has not shown.  It counts as one
bias of the document, which grows no further beyond the length of the training documents:
length alone never makes a text toxic.

Words are runs of letters, so punctuation glued to a word does not hide it.  A word
counts by itself and by its beginning, which its inflected forms share.  Both are
hashed into a fixed number of weights, which bounds the model at 1 MB whatever the
vocabulary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.llm.words import LETTERS_ONLY, hash_ranges, text_bytes, word_bounds

WEIGHT_BITS = 18
# Labelled documents the model is fitted on at most, and their words at most.
TRAINING_DOCUMENTS = 8_000
TRAINING_WORDS = 4_000_000
# Bytes of a word that stand for all words with that beginning.
STEM_BYTES = 4
# Only words get a weight whose occurrence in toxic and clean training documents differs
# by at least this likelihood ratio (chance gives it to about one word in 100,000).
LEAST_RATIO = 20.0
EPOCHS = 300
LEARNING_RATE = 0.7
SHRINKAGE = 1e-5
FIRST_BIAS = -6.0

_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?\n")] = True


@dataclass
class SentenceModel:
    weights: np.ndarray
    bias: float
    # Sentences that all but the longest hundredth of the training documents keep within.
    known_length: float = 1.0

    def probabilities(self, features: np.ndarray, sentence_starts: np.ndarray) -> np.ndarray:
        """Probability of each sentence, given the features of all words in order."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        logits = self.bias + sums[np.append(sentence_starts[1:], len(features))] - sums[sentence_starts]
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))

    def log_clean(self, probabilities: np.ndarray, document: np.ndarray, documents: int) -> np.ndarray:
        """Log-probability of each document to be clean, given those of its sentences."""
        nothing = np.log1p(-1 / (1 + np.exp(-self.bias)))
        told = np.minimum(np.log1p(-np.minimum(probabilities, 1 - 1e-12)) - nothing, 0)
        length = np.clip(np.bincount(document, minlength=documents), 1, self.known_length)
        return length * nothing + np.bincount(document, weights=told, minlength=documents)


def split_sentences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two features of every word, in order; where each sentence's features start; the
    document of each sentence; and the byte range that each sentence's words span.

    A sentence without words does not count.
    """
    flat, bounds = text_bytes(texts)
    starts, ends = word_bounds(flat, bounds, LETTERS_ONLY)
    # The beginning is hashed apart from the whole, so that a short word has two weights.
    hashes = np.stack([hash_ranges(flat, starts, ends), ~hash_ranges(flat, starts, np.minimum(ends, starts + STEM_BYTES))], 1)
    features = (hashes.ravel() >> np.uint64(64 - WEIGHT_BITS)).astype(np.int32)
    document = np.searchsorted(bounds, starts, side="right") - 1
    passed = np.cumsum(_ENDS[flat], dtype=np.int64)[starts] if len(starts) else np.zeros(0, dtype=np.int64)
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (passed[1:] != passed[:-1]) | (document[1:] != document[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    spans = np.stack([starts[first], ends[last]], axis=1) if len(first) else np.zeros((0, 2), dtype=np.int64)
    return features, 2 * first, document[first], spans


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(batch.num_rows):
            features, first, _, _ = split_sentences(batch.column(1).slice(at, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, 1), pa.array([features.tobytes()]), pa.array([first.astype(np.int32).tobytes()])],
                names=["toxic", "features", "sentences"],
            )


def fit(docs: DataFrame, labels: DataFrame, most_documents: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic).

    At most ``most_documents`` labelled documents are used, chosen by a hash of their
    id.  Labels other than 0 and 1 are ignored.  Without both kinds of label every
    sentence gets the same low probability.
    """
    known = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_documents)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")  # bounded by most_documents
        .select("toxic", "text")
        .mapInArrow(_training_rows, "toxic INT, features BINARY, sentences BINARY")
        .toArrow()
    )
    bags, words = [], 0
    for toxic, features, sentences in zip(*(rows.column(i) for i in range(3)), strict=True):
        features, sentences = (np.frombuffer(x.as_buffer(), dtype=np.int32) for x in (features, sentences))
        if len(sentences) and words < TRAINING_WORDS:
            bags.append((toxic.as_py(), features, sentences))
            words += len(features) // 2
    return fit_bags(bags)


def fit_bags(bags: list[tuple[int, np.ndarray, np.ndarray]]) -> SentenceModel:
    """Fit on (label, word features, sentence starts) of each document, by gradient
    steps with per-weight step sizes on the likelihood of the document labels."""
    size = 1 << WEIGHT_BITS
    model = SentenceModel(np.zeros(size, dtype=np.float32), FIRST_BIAS)
    labels = np.array([toxic for toxic, _, _ in bags], dtype=bool)
    if not labels.any() or labels.all():
        return model
    seen = np.zeros((2, size))
    for toxic, features, _ in bags:
        seen[int(toxic), np.unique(features)] += 1
    used = likelihood_ratio(seen, np.array([[(~labels).sum()], [labels.sum()]])) >= LEAST_RATIO

    features = np.concatenate([f for _, f, _ in bags])
    lengths = np.array([len(f) for _, f, _ in bags])
    begins = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    starts = np.concatenate([s + b for (_, _, s), b in zip(bags, begins, strict=True)])
    bag_starts = np.concatenate([[0], np.cumsum([len(s) for _, _, s in bags])[:-1]])
    per_bag = np.diff(np.append(bag_starts, len(starts)))
    # Keep the words that carry a weight; sentences that lose all stay, as empty ones.
    keep = used[features]
    starts = np.concatenate([[0], np.cumsum(keep)])[starts]
    features = features[keep]
    per_sentence = np.diff(np.append(starts, len(features)))

    model.known_length = float(np.quantile(per_bag, 0.99))
    square, bias_square = np.full(size, 1e-8), 1e-8
    for _ in range(EPOCHS):
        p = np.minimum(model.probabilities(features, starts), 1 - 1e-9)
        clean = np.exp(np.add.reduceat(np.log1p(-p), bag_starts))
        toxic = np.maximum(1 - clean, 1e-9)
        slope = p * np.repeat(np.where(labels, clean / toxic, -1.0), per_bag)
        step = np.bincount(features, weights=np.repeat(slope, per_sentence), minlength=size) / len(bags)
        step -= SHRINKAGE * model.weights
        square += step**2
        model.weights += (LEARNING_RATE * step / np.sqrt(square) * used).astype(np.float32)
        bias_step = slope.sum() / len(bags)
        bias_square += bias_step**2
        model.bias += LEARNING_RATE * bias_step / np.sqrt(bias_square)
    return model


def likelihood_ratio(seen: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """How much better two rates explain each word than one rate (the G statistic).
    ``seen`` has the clean and the toxic documents with the word, ``documents`` all."""
    expected = documents * seen.sum(axis=0) / documents.sum()

    def part(count: np.ndarray, mean: np.ndarray) -> np.ndarray:
        return count * np.log(np.maximum(count, 1e-9) / np.maximum(mean, 1e-9))

    return 2 * (part(seen, expected) + part(documents - seen, documents - expected)).sum(axis=0)


def _scorer(model: SentenceModel, sentence_threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                features, first, document, spans = split_sentences(part.column(1))
                p = model.probabilities(features, first) if len(first) else np.zeros(0)
                clean = model.log_clean(p, document, part.num_rows)
                offending: list[list[str]] = [[] for _ in range(part.num_rows)]
                hits = np.flatnonzero(p >= sentence_threshold)
                if len(hits):
                    flat, _ = text_bytes(part.column(1))
                    for i in hits:
                        begin, end = spans[i]
                        offending[document[i]].append(flat[begin:end].tobytes().decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(-np.expm1(clean)), pa.array(offending, pa.list_(pa.string()))],
                    names=["doc_id", "score", "offending"],
                )

    return score


def score_documents(docs: DataFrame, model: SentenceModel, sentence_threshold: float = 0.5) -> DataFrame:
    """(doc_id, score, offending): each document's probability of being toxic and the
    sentences whose own probability reaches ``sentence_threshold``.

    Only ``doc_id`` and ``text`` are read.  A null or wordless text gets the score of
    one sentence without known words, and no offending sentence.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return rows.mapInArrow(_scorer(model, sentence_threshold), "doc_id BIGINT, score DOUBLE, offending ARRAY<STRING>")


def toxicity_scores(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Score every document by a model that never saw the held-out fifth of ids."""
    docs = read_table(spark, landed_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, read_table(spark, landed_dir, "labels").where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
