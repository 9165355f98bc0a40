"""Near-duplicate vectors by NN-descent.

A neighbour graph starts from vectors that fall on the same side of several random
planes, in many random arrangements.  It is refined by joining each vector with the
neighbours of its neighbours and keeping the closest, until that finds nothing new.
Neighbour lists are short, so a list that is full of links may have lost some.  Vectors
with such a list are searched again for neighbours outside their own component, until no
link that is found joins two components.  Links are then counted between all vectors of
a component, in blocks of bounded size.  A sample of vectors is then compared with all others; while
their links are not found well enough, more arrangements are added to the graph.

Equal vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gapscope.llm.tables import read_table
from gapscope.operators.components import component_labels
from gapscope.sources.store import materialize

NEIGHBOURS = 8
# Pairs further apart than this never lead to links and are left out of the graph.
LEAST_COSINE = 0.6
ARRANGEMENTS = 16
GROUP_VECTORS = 400
# A refinement round that changes fewer of the neighbours than this share is the last.
LEAST_CHANGE = 0.01
BLOCK = 2048
AUDITED_VECTORS = 1024
LEAST_RECALL = 0.995

EDGE = "a BIGINT, b BIGINT, cosine DOUBLE"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def _arranger(dimensions: int, first: int, bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2000):
                part = pa.Table.from_batches([batch.slice(at, 2000)])
                vectors = _matrix(part.column("unit"))
                for arrangement in range(first, first + ARRANGEMENTS):
                    planes = np.random.default_rng(arrangement).normal(size=(dimensions, bits))
                    code = ((vectors @ planes > 0) @ (1 << np.arange(bits))).astype(np.int64)
                    group = pa.array(code * 1024 + arrangement)
                    yield from part.append_column("group", group).to_batches()

    return arrange


def _nearest(ids: np.ndarray, components: np.ndarray, vectors: np.ndarray) -> pa.Table:
    """For each vector of one group, the closest few outside its component."""
    a, b, cosine = [], [], []
    for at in range(0, len(ids), BLOCK):
        near = vectors[at : at + BLOCK] @ vectors.T
        near[components[at : at + BLOCK, None] == components] = -2
        keep = min(NEIGHBOURS, len(ids) - 1)
        best = np.argpartition(-near, keep - 1, axis=1)[:, :keep] if keep else np.zeros((len(near), 0), dtype=int)
        row, column = np.repeat(np.arange(len(near)), keep), best.ravel()
        close = near[row, column] >= LEAST_COSINE
        a.append(ids[at + row[close]])
        b.append(ids[column[close]])
        cosine.append(near[row[close], column[close]])
    return pa.table({"a": np.concatenate(a), "b": np.concatenate(b), "cosine": np.concatenate(cosine)})


def _group_edges(table: pa.Table) -> pa.Table:
    return _nearest(table.column("id").to_numpy(), table.column("component").to_numpy(), _matrix(table.column("unit")))


def _pair_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        table = pa.Table.from_batches([batch])
        cosine = np.einsum("ij,ij->i", _matrix(table.column("of_a")), _matrix(table.column("of_b"))) if len(table) else []
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(cosine, pa.float64())], names=["a", "b", "cosine"])


def _link_counter(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def count(cell: pa.Table) -> pa.Table:
        ids, block, copies = (cell.column(n).to_numpy() for n in ("id", "block", "copies"))
        vectors, one, two = _matrix(cell.column("unit")), cell.column("one")[0].as_py(), cell.column("two")[0].as_py()
        left, right = np.flatnonzero(block == one), np.flatnonzero(block == two)
        linked = vectors[left] @ vectors[right].T >= threshold
        found = [(ids[left], linked @ copies[right])]
        if one != two:
            found.append((ids[right], linked.T @ copies[left]))
        return pa.table({"id": np.concatenate([i for i, _ in found]), "n": np.concatenate([n for _, n in found]).astype(np.int64)})

    return count


def _auditor(sample: np.ndarray, ids: np.ndarray, threshold: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if len(table):
                total += ((sample @ _matrix(table.column("unit")).T) >= threshold) @ table.column("copies").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["id", "n"])

    return audit


def _first_edges(vectors: DataFrame, dimensions: int, first: int) -> DataFrame:
    """Edges between vectors of different components (id, unit, component) that one of
    the arrangements puts into one group."""
    bits = max(1, math.ceil(math.log2(max(2, vectors.count() / GROUP_VECTORS))))
    arranged = vectors.mapInArrow(
        _arranger(dimensions, first, bits), "id BIGINT, unit ARRAY<DOUBLE>, component BIGINT, `group` BIGINT"
    )
    # A group that holds many alike vectors is dealt into parts; other arrangements and
    # the refinement connect the parts.
    large = arranged.groupBy("group").count().where(F.col("count") > 2 * BLOCK)
    parts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    dealt = arranged.join(large, "group", "left").withColumn("part", F.pmod(F.xxhash64("id", "group"), parts))
    return dealt.select("group", "part", "id", "component", "unit").groupBy("group", "part").applyInArrow(_group_edges, EDGE)


def _closest(edges: DataFrame) -> DataFrame:
    """The closest neighbours of each vector, in a written table."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine"))
    both = both.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("a").orderBy(F.desc("cosine"), "b")
    return materialize(both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBOURS).drop("rank"), "neighbours")


def _refined(edges: DataFrame, vectors: DataFrame, inner: DataFrame | None = None) -> DataFrame:
    """Join neighbours of neighbours until the lists of closest ones hardly change.

    Only vectors of different components become neighbours; ``inner`` has edges inside
    components that lead on to further neighbours.
    """
    graph = _closest(edges)
    while True:
        steps = graph if inner is None else graph.unionByName(inner)
        onward = steps.select(F.col("a").alias("via"), F.col("b").alias("far"))
        pairs = steps.join(onward, F.col("b") == F.col("via")).where("a < far").select("a", F.col("far").alias("b")).distinct()
        found = (
            pairs.join(graph, ["a", "b"], "left_anti")
            .join(vectors.toDF("a", "of_a", "in_a"), "a")
            .join(vectors.toDF("b", "of_b", "in_b"), "b")
            .where("in_a <> in_b")
            .select("a", "b", "of_a", "of_b")
            .mapInArrow(_pair_cosines, EDGE)
            .where(F.col("cosine") >= LEAST_COSINE)
        )
        after = _closest(graph.unionByName(found))
        entries = after.count()
        changed = after.join(graph, ["a", "b"], "left_anti").count()
        graph = after
        if changed <= LEAST_CHANGE * entries:
            return graph


def _connected(links: DataFrame, vectors: DataFrame, dimensions: int, first: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """(node, component) of the linked vectors, and ``links`` with those that were found
    between components.

    A list loses a link only to closer ones, and the link is gone only if both its ends
    lose it, so vectors whose lists have room are not searched again.
    """
    full = links.groupBy(F.col("a").alias("id")).agg(F.count_distinct("b").alias("n")).where(F.col("n") >= NEIGHBOURS).select("id")
    crowded = materialize(vectors.select("id", "unit").join(full, "id"), "crowded-vectors")
    inner = links.join(full.toDF("a"), "a", "left_semi").join(full.toDF("b"), "b", "left_semi").select("a", "b", "cosine")
    components = component_labels(links.select("a", "b"))
    while not crowded.isEmpty():
        placed = crowded.join(components.toDF("id", "component"), "id", "left")
        placed = materialize(placed.select("id", "unit", F.coalesce("component", "id").alias("component")), "placed-vectors")
        if placed.select("component").distinct().count() == 1:
            break
        found = _refined(_first_edges(placed, dimensions, first), placed, inner).where(F.col("cosine") >= threshold)
        if found.isEmpty():
            break
        links = links.unionByName(found)
        components = component_labels(links.select("a", "b"))
    return components, links


def _count_links(units: DataFrame, components: DataFrame, threshold: float) -> DataFrame:
    """(id, component, n): the rows linked with each vector, itself included."""
    placed = units.join(components.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = placed.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    cells = (
        placed.join(sizes, "component")
        .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("component", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"), "block", "id", "copies", "unit")
    )
    linked = cells.groupBy("component", "one", "two").applyInArrow(_link_counter(threshold), "id BIGINT, n BIGINT")
    counts = linked.groupBy("id").agg(F.sum("n").alias("n"))
    return placed.join(counts, "id", "left").select("id", "component", F.coalesce("n", "copies").alias("n"))


def _recall(units: DataFrame, counted: DataFrame, threshold: float) -> float:
    """Share of a sample's links that were found, by comparing it with all vectors."""
    sample = units.orderBy(F.xxhash64("id"), "id").limit(AUDITED_VECTORS).join(counted, "id").select("id", "copies", "n", "unit").toArrow()
    ids, copies, n = (sample.column(c).to_numpy() for c in ("id", "copies", "n"))
    every = units.mapInArrow(_auditor(_matrix(sample.column("unit")), ids, threshold), "id BIGINT, n BIGINT")
    truth = {r.id: r.n for r in every.groupBy("id").agg(F.sum("n").alias("n")).collect()}
    links = sum(truth[i] - c for i, c in zip(ids.tolist(), copies.tolist(), strict=True))
    return float((n - copies).sum()) / links if links else 1.0


def similar_vector_groups(table: DataFrame, threshold: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``table``.

    ``table`` has vec_id and embedding; other columns are ignored.  Vectors are linked
    when their cosine, in double precision, is at least ``threshold``.  ``n_links``
    counts the other rows linked directly and ``component_id`` is the smallest vec_id
    reachable.  Vectors that are null, empty, zero or hold null or non-finite components
    are linked with nothing, and so are those of another length than most.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    rows = table.select("vec_id", x.alias("x")).withColumn(
        "norm", F.sqrt(F.aggregate("x", F.lit(0.0), lambda total, c: total + c * c))
    )
    usable = F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < float("inf"))
    rows = rows.select(
        "vec_id", F.when(usable, F.transform("x", lambda c: c / F.col("norm"))).alias("unit")
    ).withColumn("vector", F.when(F.col("unit").isNotNull(), F.sha2(F.array_join("unit", ","), 256)))
    rows = materialize(rows, "vectors")
    lengths = rows.where("unit IS NOT NULL").groupBy(F.size("unit").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    units = materialize(
        rows.where(F.size("unit") == lengths.n)
        .groupBy("vector")
        .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("unit").alias("unit")),
        "units",
    )
    vectors, graph, links, first = units.select("id", "unit", F.col("id").alias("component")), None, None, 0
    while True:
        edges = _first_edges(vectors, lengths.n, first)
        graph = _refined(edges if graph is None else graph.unionByName(edges), vectors)
        near = graph.where(F.col("cosine") >= threshold)
        components, links = _connected(near if links is None else links.unionByName(near), vectors, lengths.n, first, threshold)
        counted = materialize(_count_links(units, components, threshold), "link-counts")
        first += ARRANGEMENTS
        if _recall(units, counted, threshold) >= LEAST_RECALL:
            break
    return (
        rows.select("vec_id", "vector")
        .join(units.select("vector", "id"), "vector", "left")
        .join(counted, "id", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("n") - 1, F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def similar_embeddings(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return similar_vector_groups(read_table(spark, landed_dir, "embeddings"))
