"""Mixing documents so that domains reach target shares of all tokens.

A document rarely belongs to one domain alone.  A classifier fitted on labelled texts
gives every document a probability for each domain, and so an expected number of tokens
in each.  Every document then gets a rate, how often it should appear.  The rates are
the non-negative ones, closest to one copy each, whose expected tokens per domain match
the targets.  They are found by projected gradient steps on the squared mismatch.  A
step needs only one total per domain, so rates stay distributed; scaling the mismatch by
the inverse of the domains' overlap makes a few steps enough.

The classifier looks at how often a few character sequences occur.  They are chosen from
the labelled texts as those that best tell the domains apart, whatever the script, and
counting them takes one fast pass of built-in functions.
"""

from __future__ import annotations

import warnings
from collections import Counter

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.sources.store import materialize

# Character sequences that describe a text: so many, and one more for each domain.
SIGNS = 8
LONGEST_SIGN = 3
# Labelled documents of each domain, and characters of each, that signs are chosen from.
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARACTERS = 2_000
# Frequent sequences of each domain that are considered.
CANDIDATES = 150
# Variance that any sign's share of a text has at least.
LEAST_SPREAD = 1e-6
# Labelled documents the classifier is fitted on at most.
TRAINING_DOCUMENTS = 20_000
STEPS_PER_WRITE = 6
# Steps without a clear gain after which targets count as out of reach.
PATIENCE = 8


def occurrences(text: Column, sign: str) -> Column:
    """How often ``sign`` occurs in ``text``, counted by what its removal takes away."""
    gone = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(sign), F.lit("")))
    return gone / len(sign.encode())


def sign_counts(text: Column, signs: list[str]) -> Column:
    """How often each sign occurs in the text, and the text's bytes last."""
    return F.array(*(occurrences(text, sign) for sign in signs), F.octet_length(text).cast("double"))


def sample_texts(docs: DataFrame, known: DataFrame) -> list[tuple[str, str]]:
    """(domain, beginning of the text) of a bounded number of documents of each domain."""
    order = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id")
    few = known.withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS).select("doc_id", "domain")
    texts = docs.select("doc_id", F.substring("text", 1, SAMPLE_CHARACTERS).alias("text")).where("text <> ''")
    rows = texts.join(F.broadcast(few), "doc_id").select("domain", "text").collect()  # bounded by the sample
    return sorted((r.domain, r.text) for r in rows)


def choose_signs(texts: list[tuple[str, str]]) -> list[str]:
    """The character sequences that best tell the domains of ``texts`` apart together.

    Each step adds the sequence that lowers the bound on confusing any two domains most,
    after taking out what the sequences chosen so far already say.
    """
    domains = sorted({domain for domain, _ in texts})
    if len(domains) < 2:
        return []
    counts = [Counter(text[i : i + n] for n in range(1, LONGEST_SIGN + 1) for i in range(len(text) - n + 1)) for _, text in texts]
    sizes = [len(text.encode()) for _, text in texts]
    candidates: set[str] = set()
    for domain in domains:
        # A sequence counts once for each text, so that one text alone cannot propose it.
        uses = Counter(sign for (of, _), count in zip(texts, counts, strict=True) if of == domain for sign in count)
        total = sum((count for (of, _), count in zip(texts, counts, strict=True) if of == domain), Counter())
        for n in range(1, LONGEST_SIGN + 1):
            ranked = sorted((-uses[sign], -total[sign], sign) for sign in uses if len(sign) == n)
            candidates.update(sign for *_, sign in ranked[:CANDIDATES])
    signs = sorted(candidates)
    share = np.array([[count[sign] / size for sign in signs] for count, size in zip(counts, sizes, strict=True)])
    of = np.array([domains.index(domain) for domain, _ in texts])
    mean = np.array([share[of == d].mean(axis=0) for d in range(len(domains))])
    within = share - mean[of]
    chosen: list[int] = []
    apart = np.zeros((len(domains), len(domains)))
    while len(chosen) < min(SIGNS + len(domains), len(signs)):
        spread = (within**2).mean(axis=0) + LEAST_SPREAD
        confused = sum(np.exp(-(apart[d][:, None] + (mean - mean[d]) ** 2 / spread) / 8).sum(axis=0) for d in range(len(domains)))
        confused[chosen] = np.inf
        best = int(np.argmin(confused))
        chosen.append(best)
        apart += (mean[:, None, best] - mean[None, :, best]) ** 2 / spread[best]
        known = within[:, best] @ within / (len(texts) * spread[best])
        mean = mean - np.outer(mean[:, best], known)
        within = within - np.outer(within[:, best], known)
    return [signs[i] for i in chosen]


def fit_domains(described: DataFrame, known: DataFrame) -> tuple[list[str], np.ndarray]:
    """Domain names, and each domain's weight for every sign's share and a constant.

    ``described`` has doc_id and ``signs``; ``known`` has doc_id and ``domain`` of a bounded
    number of documents.  The shares are modelled as normal with one common covariance,
    which makes the log-odds between domains linear in the shares.
    """
    rows = described.join(F.broadcast(known), "doc_id").select("domain", "signs").toArrow()
    if not len(rows):
        return ["all"], np.zeros((1, 1))
    names, of = np.unique(np.array(rows.column("domain").to_pylist()), return_inverse=True)
    signs = rows.column("signs").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(of), -1)
    share = signs[:, :-1] / np.maximum(signs[:, -1:], 1)
    mean = np.array([share[of == d].mean(axis=0) for d in range(len(names))])
    within = share - mean[of]
    covariance = within.T @ within / len(of) + LEAST_SPREAD * np.eye(share.shape[1])
    slopes = np.linalg.solve(covariance, mean.T).T
    constant = np.log(np.bincount(of) / len(of)) - (mean * slopes).sum(axis=1) / 2
    return names.tolist(), np.column_stack([slopes, constant])


def with_memberships(described: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``members``: the probability of each domain."""
    n = weights.shape[1] - 1
    size = F.greatest(F.element_at("signs", -1), F.lit(1.0))
    scores = []
    for row in weights.tolist():
        total = F.lit(row[n])
        for i, weight in enumerate(row[:n]):
            total += F.get("signs", F.lit(i)) / size * weight
        scores.append(total)
    rows = described.withColumn("_scores", F.array(*scores))
    rows = rows.withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    return rows.withColumn("members", F.transform("_odds", lambda x: x / total)).drop("_scores", "_odds")


def _overlap(rows: DataFrame, domain: list[Column]) -> np.ndarray:
    """How strongly each pair of domains shares documents."""
    d = len(domain)
    sums = rows.agg(*(F.sum(domain[i] * domain[j]).alias(f"g{i}_{j}") for i in range(d) for j in range(i + 1))).first()
    return np.array([[sums[f"g{max(i, j)}_{min(i, j)}"] or 0.0 for j in range(d)] for i in range(d)])


def document_rates(members: DataFrame, targets: np.ndarray, tolerance: float = 1e-4) -> DataFrame:
    """Add ``rate`` to rows with ``members`` and ``tokens`` (none may be null).

    ``targets`` has each domain's share of all expected tokens; the total stays as it is.
    A domain that no document belongs to cannot be reached and is left out.  Steps go on
    until every share is within ``tolerance``.  Where no rates reach the targets, as with
    documents that all belong to two domains alike, a warning tells by how much the best
    rates found miss them.
    """
    d = len(targets)
    domain = [F.get("members", F.lit(i)) * F.col("tokens") for i in range(d)]

    def shares(rows: DataFrame) -> np.ndarray:
        sums = rows.agg(*(F.sum(domain[i] * F.col("rate")).alias(f"t{i}") for i in range(d))).first()
        return np.array([sums[f"t{i}"] or 0.0 for i in range(d)])

    rows = members.withColumn("rate", F.lit(1.0))
    now = shares(rows)
    total = max(now.sum(), 1e-12)
    reachable = now > 1e-9 * max(total, 1.0)
    wanted = np.where(reachable, targets, 0.0)
    wanted = wanted / max(wanted.sum(), 1e-12) * now.sum()

    inverse = None
    best, best_missed, since_best, missed_before, step = rows, np.inf, 0, np.inf, 0
    while True:
        missed = np.abs(wanted - now).max() / total
        since_best = 0 if missed < 0.9 * best_missed else since_best + 1
        if missed < best_missed:
            best, best_missed = rows, missed
        if missed <= tolerance:
            return rows
        if since_best >= PATIENCE:
            warnings.warn(f"Targets are missed by up to {best_missed:.2%} of all tokens", stacklevel=2)
            return best
        # Documents at rate 0 no longer give way; once that slows the steps down, scale them anew.
        if inverse is None or missed > 0.5 * missed_before:
            inverse = np.linalg.pinv(_overlap(rows.where("rate > 0"), domain), rcond=1e-10)
        missed_before = missed
        change = F.lit(0.0)
        for i, push in enumerate((inverse @ (wanted - now)).tolist()):
            change += domain[i] * push
        rows = rows.withColumn("rate", F.greatest(F.lit(0.0), F.col("rate") + change))
        step += 1
        if step % STEPS_PER_WRITE == 0:
            rows = materialize(rows, "rates")
        now = shares(rows)


def mix_documents(docs: DataFrame, labelled: DataFrame, evenness: float = 0.5) -> DataFrame:
    """(doc_id, tokens, domain, membership, rate, copies) for every row of ``docs``.

    ``labelled`` names the ``domain`` of some documents.  Target shares are the present
    ones to the power of ``evenness``: 1 leaves the mix alone, 0 makes all domains
    equal.  ``domain`` is the likeliest one and ``membership`` its probability.
    ``copies`` rounds the rate up or down by a hash of the id, so that copies average
    the rate.  Tokens are words, parted by any run of white space; a null or wordless text has none and rate 1.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    words = F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[ \\t-\\r]++"))).otherwise(0)
    known = labelled.where("doc_id IS NOT NULL AND domain IS NOT NULL").dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS).select("doc_id", "domain")
    known = materialize(known, "labelled-domains")
    signs = choose_signs(sample_texts(docs, known))
    described = materialize(
        docs.select("doc_id", sign_counts(text, signs).alias("signs"), words.cast("double").alias("tokens")), "signs"
    )
    names, weights = fit_domains(described, known)
    members = materialize(with_memberships(described, weights).select("doc_id", "tokens", "members"), "members")
    present = members.agg(*(F.sum(F.get("members", F.lit(i)) * F.col("tokens")).alias(f"t{i}") for i in range(len(names)))).first()
    shares = np.maximum(np.array([present[f"t{i}"] or 0.0 for i in range(len(names))]), 1e-12) ** evenness
    rated = document_rates(members, shares / shares.sum())
    best = F.array_max("members")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return rated.select(
        "doc_id",
        F.col("tokens").cast("bigint").alias("tokens"),
        F.get(F.array(*map(F.lit, names)), (F.array_position("members", best) - 1).cast("int")).alias("domain"),
        best.alias("membership"),
        "rate",
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """``docs`` with each row as often as ``mix`` (doc_id, copies) says; rows that it does
    not name, those without an id included, once."""
    copies = mix.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row")).join(copies, "doc_id", "left")
    times = F.coalesce("copies", F.lit(1))
    return rows.where(times > 0).withColumn("_n", F.explode(F.sequence(F.lit(1), times))).select("row.*")


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Domain of each labelled document: its language and whether it was rated good."""
    quality = F.when(F.col("quality") == 1, "good").otherwise("poor")
    return (
        labels.where("quality IN (0, 1)")
        .join(docs.select("doc_id", "lang").where("lang IS NOT NULL"), "doc_id")
        .select("doc_id", F.concat_ws("/", "lang", quality).alias("domain"))
    )


def mixing_rates(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How often each document should appear for a more even mix of languages and
    qualities."""
    docs = read_table(spark, landed_dir, "documents")
    return mix_documents(docs, labelled_languages(docs, read_table(spark, landed_dir, "labels")))
