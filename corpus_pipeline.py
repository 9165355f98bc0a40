"""From raw documents to packed training sequences, in five stages.

Every stage reads what its predecessor kept from a written table, so a lost executor
never repeats earlier stages.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.llm import mixing, near_duplicates, packing, personal_data, toxicity
from gapscope.llm.tables import read_table
from gapscope.sources.store import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not; rows without an id stay."""
    model = toxicity.fit(docs, read_table(spark, landed_dir, "labels"))
    toxic = toxicity.score_documents(docs, model).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles.

    Rows that repeat a document's id and text are dropped too.  Rows without an id are
    told apart by their text, and give way to alike documents that have one.
    """
    text = F.xxhash64("text")
    # Above all usual ids, as the smallest of a group is kept.
    key = F.coalesce("doc_id", F.shiftrightunsigned(text, 2) + F.lit(1 << 62))
    keyed = docs.withColumns({"_key": key, "_text": text})
    groups = near_duplicates.near_duplicate_groups(
        keyed.select(F.col("_key").alias("doc_id"), "text"), shingle_words=5, similar_percent=80
    )
    kept = keyed.join(groups.where("NOT kept").select(F.col("doc_id").alias("_key")), "_key", "left_anti")
    return kept.dropDuplicates(["_key", "_text"]).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """Replace personal data and credentials by their kind."""
    return personal_data.mask_documents(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """Repeat or leave out documents for a more even mix of languages and qualities."""
    labelled = mixing.labelled_languages(docs, read_table(spark, landed_dir, "labels"))
    return mixing.repeat_documents(docs, mixing.mix_documents(docs, labelled))


def pack_sequences(spark: SparkSession, docs: DataFrame, landed_dir: str) -> DataFrame:
    """Places of all document pieces in sequences of 1,024 tokens."""
    return packing.pack_documents(docs, packing.default_tokenizer(), keep_ids=False).drop("ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("mixing", mix_domains),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Apply all stages to the landed documents."""
    docs = read_table(spark, landed_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, landed_dir), name.replace(" ", "-"))
    return docs
