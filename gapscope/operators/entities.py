"""Business entity resolution: connected components of licences.

Licences are linked when their rows share a business identifier (stripped,
non-empty ``ubi``) or share both a trading-name key and a cleaned ZIP.  The link
graph is bipartite: licences on one side, identifier keys on the other.  Entities
are its connected components, labelled by their smallest licence number.

Each key links its licences to the first of them, so a business with a large share
of all licences adds one link per licence.  The components of these links are found by
:func:`gapscope.operators.components.component_labels`, over numbers that stand for the
licences, as they take far less memory than the licence numbers themselves.

Tables that are joined on a key or component are written first.  Adaptive execution can
then split the join where one key or component holds a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscope.functions.text import clean_zip, name_key, strip
from gapscope.operators.components import component_labels
from gapscope.sources.store import materialize


def licence_links(feed: DataFrame) -> DataFrame:
    """(license_number, key) edges; rows of one licence may repeat them."""
    ubi, name, zip5 = F.nullif(strip("ubi"), F.lit("")), name_key("trade_name"), clean_zip("zip")
    keys = F.array(F.concat(F.lit("u:"), ubi), F.concat(F.lit("n:"), zip5, F.lit("|"), name))
    return feed.select("license_number", F.explode(keys).alias("link_key")).where(F.col("link_key").isNotNull())


def component_members(nodes: DataFrame, links: DataFrame, node: str) -> DataFrame:
    """(node, label, size): the smallest node id of the node's component, and its number of nodes.

    ``nodes`` has column ``node``; ``links`` has ``node`` and ``link_key``, and two
    nodes are connected when they share a key (directly or through a chain).
    """
    ids = materialize(nodes.select(node, F.monotonically_increasing_id().alias("_id")), "node-ids")
    keyed = materialize(links.join(ids, node).select("_id", "link_key"), "node-keys")
    firsts = keyed.groupBy("link_key").agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"))
    shared = materialize(firsts.where("_first < _last").drop("_last"), "shared-keys")
    stars = keyed.join(shared, "link_key").where("_id <> _first").select(F.col("_id").alias("a"), F.col("_first").alias("b"))
    labels = component_labels(stars).toDF("_id", "_component")
    placed = ids.join(labels, "_id", "left").select(node, F.coalesce("_component", "_id").alias("_component"))
    components = placed.groupBy("_component").agg(F.min(node).alias("label"), F.count(F.lit(1)).alias("size"))
    return placed.join(materialize(components, "components"), "_component").select(node, "label", "size")


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "license_number") -> DataFrame:
    """(node, label) of :func:`component_members`."""
    return component_members(nodes, links, node).select(node, "label")


def resolve_entities(feed: DataFrame) -> DataFrame:
    """One row per licence: entity_id (smallest licence number in its entity)
    and entity_size (licences in the entity)."""
    licences = feed.select("license_number").distinct()
    return component_members(licences, licence_links(feed), "license_number").toDF("license_number", "entity_id", "entity_size")
