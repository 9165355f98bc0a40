"""Incremental market refresh: fold newly landed batches into the market state.

The market scores depend on the records only through sums per
(city, ZIP, code, description, category): record count and coordinate sums.
That *market state* is a small table (bounded by distinct keys, not records), so
a refresh stages only the new batches, reduces them to the same grain, adds them
to the previous state and rescores, without touching earlier batches.

Each refresh writes everything new (state, dimensions, fact rows, staged rows and the
list of folded batches) as versions of stored tables and then publishes one release that
names them all.  A refresh stopped before that leaves the previous release in force, so
a batch is never folded twice or half-way.  The release also holds how many rows of each
batch had landed; if more land later, the next refresh folds just those.

The location and industry dimensions follow from the state: existing members
keep their keys and new members get keys after the current maximum, so keys
stay stable across refreshes.  The fact table grows by the new records' rows,
plus one more row per earlier record for every description its (code,
category) gained, so it always equals a fact built from all batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.operators import scoring, warehouse
from gapscope.operators.keys import number_rows
from gapscope.operators.lookups import population_lookup
from gapscope.operators.staging import assess, kept_rows, licence_feed_roles
from gapscope.plans.resume import landed_batches, pending_batches
from gapscope.sources.store import MERGE_AFTER, TableStore, materialize, scratch_scope

STATE_KEY = ["city", "zip_code", "naics_code", "naics_description", "strategic_category"]
REFRESHED = "refreshed_warehouse"
INC_STATE = "market_state"
INC_BATCHES = "refreshed_batches"
INC_LOCATIONS = "refreshed_dim_locations"
INC_INDUSTRIES = "refreshed_dim_industries"
INC_FACT = "refreshed_fact"
INC_STAGING = "refreshed_staging"


def refreshed_table(store: TableStore, name: str) -> DataFrame | None:
    """One table of the last complete refresh; None before the first."""
    versions = store.released(REFRESHED).get(name)
    return store.read_versions(name, versions) if versions else None


def not_yet_folded(staged: DataFrame, earlier: DataFrame | None, folded: DataFrame | None) -> DataFrame:
    """Staged rows of pending batches without those that an earlier refresh folded.

    Only batches folded before are compared row by row, copies counted.
    """
    if earlier is None or folded is None:
        return staged
    late = staged.join(folded, "batch_id", "left_semi").select(staged.columns)
    known = earlier.join(staged.select("batch_id").distinct(), "batch_id", "left_semi").select(staged.columns)
    return staged.join(folded, "batch_id", "left_anti").select(staged.columns).unionByName(late.exceptAll(known))


def fold(previous: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Add new partial sums to the previous state."""
    rows = partials if previous is None else previous.unionByName(partials)
    return rows.groupBy(*STATE_KEY).agg(
        F.sum("_n").cast("long").alias("_n"),
        F.sum("_lat_sum").alias("_lat_sum"),
        F.sum("_lon_sum").alias("_lon_sum"),
    )


def refresh(
    spark: SparkSession,
    feed: DataFrame,
    manifest: DataFrame,
    cities: DataFrame,
    classifier,
    city_profiles: DataFrame,
    store: TableStore,
    max_batches: int | None = None,
) -> DataFrame | None:
    """Fold pending landed batches into the market state, the dimensions and the
    fact; returns the current state.

    All tables are read as of the last release, and nothing written here counts before
    the next one is published.
    """
    released = store.released(REFRESHED)
    before = {name: store.read_versions(name, versions) for name, versions in released.items()}
    state, earlier, previous_fact = (before.get(name) for name in (INC_STATE, INC_STAGING, INC_FACT))
    # A batch is folded again when more of its rows have landed.
    folded = before[INC_BATCHES].groupBy("batch_id").agg(F.max("landed_rows").alias("landed_rows")) if before else None
    versions: dict[str, list[str]] = {}

    def extend(name: str, rows: DataFrame) -> None:
        known = released.get(name, [])
        if len(known) < MERGE_AFTER:
            versions[name] = [*known, store.add(name, rows)]
        else:
            versions[name] = [store.add(name, before[name].unionByName(rows))]

    with scratch_scope(spark):
        pending = pending_batches(landed_batches(feed, manifest), folded)
        if max_batches is not None:
            pending = pending.orderBy("landed_at", "batch_id").limit(max_batches)
        pending = materialize(pending, "refresh-batches")
        if pending.isEmpty():
            return state
        rows = feed.join(pending, "batch_id", "left_semi")
        staged = kept_rows(assess(licence_feed_roles(rows), cities), classifier, keep=("batch_id", "record_id"))
        staged = materialize(not_yet_folded(staged, earlier, folded), "refresh-staged")
        versions[INC_STATE] = [store.put(INC_STATE, fold(state, scoring.cell_partials(staged)))]
        new_state = store.read_versions(INC_STATE, versions[INC_STATE])
        dimensions = []
        for name, members in dimensions_from_state(new_state, city_profiles, before).items():
            versions[name] = [store.put(name, members)]
            dimensions.append(store.read_versions(name, versions[name]))
        fact = fact_delta(staged, earlier, *dimensions, before.get(INC_INDUSTRIES))
        top = (previous_fact.agg(F.max("fact_key")).first()[0] if previous_fact else None) or 0
        extend(INC_FACT, number_rows(fact, "_delta_key").select((F.col("_delta_key") + F.lit(int(top))).alias("fact_key"), *fact.columns))
        extend(INC_STAGING, staged)
        extend(INC_BATCHES, pending.select("batch_id", "landed_rows"))
        store.publish(REFRESHED, versions)
    return new_state


def fact_delta(
    new_staged: DataFrame,
    old_staged: DataFrame | None,
    locations: DataFrame,
    industries: DataFrame,
    previous_industries: DataFrame | None,
) -> DataFrame:
    """Fact rows a refresh adds: every new record with all its industry rows, and
    every earlier record once more for each description its (code, category)
    gained in this refresh."""
    new_rows = warehouse.fact_rows(new_staged, locations, industries)
    if old_staged is None or previous_industries is None:
        return new_rows
    match = ["naics_code", "naics_description", "strategic_category"]
    cond = None
    for c in match:
        term = industries[c].eqNullSafe(previous_industries[c])
        cond = term if cond is None else cond & term
    gained = industries.join(previous_industries.select(*match), cond, "left_anti")
    return new_rows.unionByName(warehouse.fact_rows(old_staged, locations, gained))


def refreshed_fact(spark: SparkSession, store: TableStore) -> DataFrame | None:
    """The incrementally maintained fact table as of the last commit."""
    fact = refreshed_table(store, INC_FACT)
    return None if fact is None else fact.select(*warehouse.FACT_COLUMNS)


def market_gap_from_state(state: DataFrame, city_profiles: DataFrame, ordered: bool = True) -> DataFrame:
    return scoring.score_cells(scoring.cells_from_partials(state, city_profiles), ordered)


def _stable_keys(members: DataFrame, previous: DataFrame | None, key: str, match: list[str]) -> DataFrame:
    """Keep previous keys of known members (matched null-safely); number new
    members after the largest key, in ``match`` order with nulls last."""
    order = [F.asc_nulls_last(c) for c in match]
    if previous is None:
        return number_rows(members, key, order_by=order)
    cond = None
    for c in match:
        term = members[c].eqNullSafe(previous[c])
        cond = term if cond is None else cond & term
    known = members.join(previous.select(key, *match), cond, "inner").select(
        previous[key], *[members[c] for c in members.columns]
    )
    new = members.join(previous.select(*match), cond, "left_anti")
    top = previous.agg(F.max(key)).first()[0] or 0
    fresh = number_rows(new, "_new_key", order_by=order).select(
        (F.col("_new_key") + F.lit(int(top))).alias(key), *members.columns
    )
    return known.unionByName(fresh)


def dimensions_from_state(state: DataFrame, city_profiles: DataFrame, before: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Both dimensions, by table name, with the keys their members had ``before``."""
    loc_sums = state.groupBy("city", "zip_code").agg(
        (F.sum("_lat_sum") / F.sum("_n")).alias("centroid_lat"),
        (F.sum("_lon_sum") / F.sum("_n")).alias("centroid_lon"),
    )
    pops = population_lookup(city_profiles)
    locations = loc_sums.join(pops, F.col("city") == F.col("_pop_city"), "left").select(
        "city",
        "zip_code",
        F.coalesce(F.col("_pop"), F.lit(0)).cast("int").alias("estimated_population"),
        "centroid_lat",
        "centroid_lon",
    )
    industries = state.select("naics_code", "naics_description", "strategic_category").distinct()
    loc = _stable_keys(locations, before.get(INC_LOCATIONS), "location_key", ["city", "zip_code"])
    match = ["naics_code", "naics_description", "strategic_category"]
    ind = _stable_keys(industries, before.get(INC_INDUSTRIES), "industry_key", match)
    return {
        INC_LOCATIONS: loc.select("location_key", *locations.columns),
        INC_INDUSTRIES: ind.select("industry_key", *industries.columns),
    }


def refreshed_dimensions(spark: SparkSession, store: TableStore) -> tuple[DataFrame | None, DataFrame | None]:
    return refreshed_table(store, INC_LOCATIONS), refreshed_table(store, INC_INDUSTRIES)
