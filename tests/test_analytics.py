"""Approximate figures, entity resolution, hotspots, prediction and the
incremental refresh, each checked against an exact or brute-force answer."""

from __future__ import annotations

import collections
import math

import pytest

from gapscope.config import UNICODE_WHITESPACE
from gapscope.jobs import analytics
from gapscope.jobs.common import Inputs
from gapscope.operators import clusters, predict
from gapscope.operators.lookups import Classifier
from gapscope.sources.landed import Landed
from gapscope.sources.store import TableStore
from tests.helpers import duckdb_rows, normalized


def test_approx_distinct_businesses_within_error(spark, medium_dir):
    got = {
        (r.city, r.zip_code, r.strategic_category): (r.record_count, r.approx_business_count)
        for r in analytics.approx_distinct_businesses_per_cell(spark, medium_dir).collect()
    }
    _, exact = duckdb_rows(analytics.APPROX_DISTINCT_BUSINESSES_EXACT_SQL, medium_dir)
    assert len(got) == len(exact)
    within_10 = 0
    for city, zip_code, cat, records, businesses in exact:
        n, est = got[(city, zip_code, cat)]
        assert n == records
        if businesses < 10:
            assert abs(est - businesses) <= 2
        else:
            assert abs(est - businesses) <= 0.2 * businesses
        within_10 += abs(est - businesses) <= 0.1 * max(businesses, 1)
    assert within_10 >= 0.95 * len(exact)


def test_approx_tenure_quantiles_rank_error(spark, medium_dir):
    staged = Inputs.load(spark, medium_dir).staged_feed()
    ages = collections.defaultdict(list)
    import datetime as dt

    for r in staged.where("open_date is not null").select("city", "open_date").collect():
        ages[r.city].append((dt.date(2027, 1, 1) - r.open_date.date()).days)
    for row in analytics.approx_tenure_quantiles(spark, medium_dir).collect():
        values = sorted(ages[row.city])
        assert row.dated_count == len(values)
        slack = max(1, math.ceil(0.01 * len(values)))
        for q, got in ((0.5, row.p50_days), (0.9, row.p90_days)):
            target = q * len(values)
            lo = values.index(got) if got in values else None
            hi = len(values) - 1 - values[::-1].index(got) if got in values else None
            assert lo is not None and lo - slack <= target <= hi + 1 + slack


def test_approx_top_codes_near_exact(spark, medium_dir):
    feed = spark.read.parquet(f"{medium_dir}/licence_feed.parquet").select("naics_code").collect()
    counts = collections.Counter()
    for (code,) in feed:
        if code is not None and code.strip():
            counts[code.strip()] += 1
    total = sum(counts.values())
    rows = analytics.approx_top_naics_codes(spark, medium_dir).collect()
    assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
    for r in rows:
        assert abs(r.approx_count - counts[r.code]) <= 0.001 * total
    kth = sorted(counts.values(), reverse=True)[9]
    must = {c for c, n in counts.items() if n > kth + 0.002 * total}
    assert must <= {r.code for r in rows}


def _brute_force_entities(rows):
    import re

    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_key = {}
    ws = UNICODE_WHITESPACE
    for lic, ubi, name, zip_raw in rows:
        parent.setdefault(lic, lic)
        keys = []
        if ubi is not None and ubi.strip(ws):
            keys.append("u:" + ubi.strip(ws))
        if name is not None and zip_raw is not None:
            nk = re.sub(f"[{ws}]+", " ", name.strip(ws)).lower()
            digits = re.sub("[^0-9]", "", zip_raw)[:5]
            if nk and len(digits) == 5:
                keys.append("n:" + digits + "|" + nk)
        for k in keys:
            if k in by_key:
                union(lic, by_key[k])
            else:
                by_key[k] = lic
    labels = {lic: find(lic) for lic in parent}
    sizes = collections.Counter(labels.values())
    return {lic: (lab, sizes[lab]) for lic, lab in labels.items()}


def test_entity_resolution_matches_union_find(spark, data_root):
    for folder in ("sf0.001", "odd"):
        landed_dir = f"{data_root}/{folder}"
        rows = [
            tuple(r)
            for r in spark.read.parquet(f"{landed_dir}/licence_feed.parquet")
            .select("license_number", "ubi", "trade_name", "zip")
            .collect()
        ]
        expected = _brute_force_entities(rows)
        got = {r.license_number: (r.entity_id, r.entity_size) for r in analytics.business_entity_resolution(spark, landed_dir).collect()}
        assert got == expected


def test_hotspots_match_grid_flood_fill(spark, small_dir):
    staged = Inputs.load(spark, small_dir).staged_feed()
    cell, min_points = 0.001, 3
    points = staged.select("city", "latitude", "longitude").collect()
    counts = collections.Counter((p.city, math.floor(p.latitude / cell), math.floor(p.longitude / cell)) for p in points)
    dense = {c for c, n in counts.items() if n >= min_points}
    seen, sizes = set(), collections.Counter()
    for start in dense:
        if start in seen:
            continue
        stack, members = [start], 0
        seen.add(start)
        while stack:
            city, gx, gy = stack.pop()
            members += counts[(city, gx, gy)]
            for dx in (-1, 0, 1):
                for dy in (-1, 0, 1):
                    nb = (city, gx + dx, gy + dy)
                    if nb in dense and nb not in seen:
                        seen.add(nb)
                        stack.append(nb)
        sizes[(start[0], members)] += 1
    got = collections.Counter((r.city, r.point_count) for r in clusters.hotspot_clusters(staged, cell, min_points).collect())
    assert got == sizes


def test_category_prediction_held_out_accuracy(spark, medium_dir):
    landed = Landed(spark, medium_dir)
    records = predict.labelled_records(landed.licence_feed, Classifier.from_table(landed.naics_rules))
    usable = records.where("usable_code")
    train, test = usable.randomSplit([0.8, 0.2], seed=7)
    model = predict.category_model(train)
    scored = predict.predict_categories(model, test).select("strategic_category", "predicted_category").collect()
    accuracy = sum(r.strategic_category == r.predicted_category for r in scored) / len(scored)
    majority = max(collections.Counter(r.strategic_category for r in scored).values()) / len(scored)
    assert accuracy > max(0.8, majority + 0.2), (accuracy, majority)
    out = analytics.predict_category_from_description(spark, medium_dir)
    assert out.count() == records.where("not usable_code").count()


def test_incremental_refresh_equals_full_rebuild(spark, medium_dir, scratch):
    root = f"{scratch}/incremental"
    first = analytics.incremental_warehouse_refresh(spark, medium_dir, root, max_batches=1)
    assert first.count() > 0
    keys_before = {(r.city, r.zip_code): r.location_key for r in TableStore(spark, root).read("refreshed_dim_locations").collect()}
    refreshed = analytics.incremental_warehouse_refresh(spark, medium_dir, root)
    again = analytics.incremental_warehouse_refresh(spark, medium_dir, root)  # nothing new: same answer
    keys_after = {(r.city, r.zip_code): r.location_key for r in TableStore(spark, root).read("refreshed_dim_locations").collect()}
    assert all(keys_after[k] == v for k, v in keys_before.items())
    assert sorted(keys_after.values()) == list(range(1, len(keys_after) + 1))
    # Every landed primary row is folded exactly once: same scores as a rebuild over landed batches.
    inputs = Inputs.load(spark, medium_dir)
    feed = inputs.landed.licence_feed
    manifest = inputs.landed.feed_batches.where("source = 'primary_feed' and landed_at is not null")
    landed_ids = [r.batch_id for r in manifest.select("batch_id").collect()]
    from gapscope.operators.scoring import market_gap_from_staged

    rebuilt = market_gap_from_staged(inputs.staged_feed(feed.where(feed.batch_id.isin(landed_ids))), inputs.city_profiles)
    assert normalized(refreshed.collect()) == normalized(rebuilt.collect())
    assert normalized(again.collect()) == normalized(refreshed.collect())


def test_incremental_fact_equals_fact_over_all_batches(spark, medium_dir, scratch):
    from pyspark.sql import functions as F

    from gapscope.operators import warehouse
    from gapscope.plans import incremental

    root = f"{scratch}/incremental-fact"
    analytics.incremental_warehouse_refresh(spark, medium_dir, root, max_batches=1)
    analytics.incremental_warehouse_refresh(spark, medium_dir, root)
    store = TableStore(spark, root)
    fact = incremental.refreshed_fact(spark, store)
    locations, industries = incremental.refreshed_dimensions(spark, store)
    keys = sorted(r.fact_key for r in fact.select("fact_key").collect())
    assert keys == list(range(1, len(keys) + 1))

    def described(f, loc, ind):
        return normalized(
            f.join(loc, "location_key")
            .join(ind.withColumnRenamed("naics_description", "industry_description"), "industry_key")
            .select(
                "ubi", "city", "zip_code", "naics_code", "industry_description", "strategic_category",
                "business_name", "naics_description", "latitude", "longitude", "open_date", "status",
            )
            .collect()
        )

    inputs = Inputs.load(spark, medium_dir)
    feed = inputs.landed.licence_feed
    landed_ids = [r.batch_id for r in inputs.landed.feed_batches.where("source = 'primary_feed' and landed_at is not null").collect()]
    staged = inputs.staged_feed(feed.where(F.col("batch_id").isin(landed_ids)))
    full_loc = warehouse.dim_locations(staged, inputs.city_profiles)
    full_ind = warehouse.dim_industries(staged)
    full_fact = warehouse.fact_market_activity(staged, full_loc, full_ind)
    assert described(fact, locations, industries) == described(full_fact, full_loc, full_ind)
    # A refresh with nothing new leaves the fact unchanged.
    analytics.incremental_warehouse_refresh(spark, medium_dir, root)
    assert incremental.refreshed_fact(spark, store).count() == len(keys)


def test_refresh_folds_rows_landing_after_their_batch(spark, medium_dir, scratch):
    from gapscope.plans import incremental

    inputs = Inputs.load(spark, medium_dir)
    feed = inputs.landed.licence_feed
    rest = (inputs.landed.feed_batches, inputs.cities, inputs.classifier, inputs.city_profiles)
    late, whole = TableStore(spark, f"{scratch}/refresh-late"), TableStore(spark, f"{scratch}/refresh-whole")
    incremental.refresh(spark, feed.where("record_id % 10 > 0"), *rest, late)
    states = [incremental.refresh(spark, feed, *rest, store) for store in (late, whole)]
    scores = [normalized(incremental.market_gap_from_state(s, inputs.city_profiles).collect()) for s in states]
    assert scores[0] == scores[1]
    facts = [incremental.refreshed_fact(spark, store).count() for store in (late, whole)]
    assert facts[0] == facts[1]


@pytest.mark.parametrize("direction", [1, -1])
def test_components_of_a_long_chain(spark, direction):
    from gapscope.operators.entities import connected_components

    n = 300
    ids = [f"L{i:04d}" for i in range(n)][::direction]
    nodes = spark.createDataFrame([(i,) for i in ids], "license_number string")
    # Licence i and licence i+1 share key k{i}: one long chain.
    links = spark.createDataFrame(
        [(ids[i], f"k{i}") for i in range(n - 1)] + [(ids[i + 1], f"k{i}") for i in range(n - 1)],
        "license_number string, link_key string",
    )
    labels = {r.license_number: r.label for r in connected_components(nodes, links).collect()}
    assert set(labels.values()) == {min(ids)} and len(labels) == n


def test_entity_market_gap_counts_distinct_entities(spark, small_dir):
    feed_rows = [
        tuple(r)
        for r in spark.read.parquet(f"{small_dir}/licence_feed.parquet")
        .select("license_number", "ubi", "trade_name", "zip")
        .collect()
    ]
    entity_of = {lic: label for lic, (label, _) in _brute_force_entities(feed_rows).items()}
    inputs = Inputs.load(spark, small_dir)
    from gapscope.operators.staging import kept_rows

    staged = kept_rows(inputs.assessed_feed(), inputs.classifier, keep=("record_id", "license_number")).collect()
    expected = collections.defaultdict(set)
    for r in staged:
        expected[(r.city, r.zip_code, r.strategic_category)].add(entity_of[r.license_number])
    got = {(r.city, r.zip_code, r.strategic_category): r.competitor_count for r in analytics.entity_market_gap(spark, small_dir).collect()}
    assert got == {k: len(v) for k, v in expected.items()}


def test_components_link_numbers_instead_of_names(spark, monkeypatch):
    from gapscope.operators import entities

    seen, find = [], entities.component_labels
    monkeypatch.setattr(entities, "component_labels", lambda links: seen.append(links.dtypes) or find(links))
    nodes = spark.createDataFrame([("c",), ("b",), ("a",), ("z",)], "license_number string")
    links = spark.createDataFrame(
        [("c", "k"), ("c", "k"), ("b", "k"), ("b", "m"), ("a", "m"), ("z", "n")], "license_number string, link_key string"
    )
    members = entities.component_members(nodes, links, "license_number").collect()
    assert sorted(map(tuple, members)) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("z", "z", 1)]
    assert seen == [[("a", "bigint"), ("b", "bigint")]]


def test_entity_cells_read_staged_rows_once(spark, small_dir, tmp_path):
    from gapscope.operators import scoring

    rows = [("A", "12345", "Retail", 1.0, 3.0, "x"), ("A", "12345", "Retail", 2.0, 5.0, "y"), ("A", "12345", "Food", 6.0, 1.0, "y")]
    schema = "city string, zip_code string, strategic_category string, latitude double, longitude double, license_number string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/staged")
    resolved = spark.createDataFrame([("x", "x"), ("y", "x")], "license_number string, entity_id string")
    profiles = Inputs.load(spark, small_dir).city_profiles
    cells = scoring.entity_cells(spark.read.parquet(f"{tmp_path}/staged"), resolved, profiles)
    assert not [f for f in cells.inputFiles() if str(tmp_path) in f]  # only the sums are read from here on
    got = {(r.strategic_category, r.competitor_count, r.latitude, r.longitude) for r in cells.collect()}
    assert got == {("Retail", 1, 3.0, 3.0), ("Food", 1, 3.0, 3.0)}
