"""Quality and licence-history jobs against expected-result SQL run in DuckDB."""

from __future__ import annotations

import pytest

from gapscope.jobs import history as hist
from gapscope.jobs import quality as q
from gapscope.operators import history as history_ops
from gapscope.operators.lookups import Classifier
from gapscope.sources.landed import Landed
from gapscope.sources.store import TableStore
from tests.helpers import assert_same_rows, normalized

CASES = [
    ("clean_zip_codes", q.clean_zip_codes, q.CLEAN_ZIP_CODES_SQL, False),
    ("classify_industries", q.classify_industries, q.CLASSIFY_INDUSTRIES_SQL, False),
    ("parse_open_dates", q.parse_open_dates, q.PARSE_OPEN_DATES_SQL, False),
    ("city_resolution", q.city_resolution, q.CITY_RESOLUTION_SQL, False),
    ("dedupe_exact_repeats", q.dedupe_exact_repeats, q.DEDUPE_EXACT_REPEATS_SQL, False),
    ("late_records", q.late_records, q.LATE_RECORDS_SQL, False),
    ("feed_column_profile", q.feed_column_profile, q.FEED_COLUMN_PROFILE_SQL, True),
    ("batch_manifest_check", q.batch_manifest_check, q.BATCH_MANIFEST_CHECK_SQL, False),
    ("multi_licence_businesses", q.multi_licence_businesses, q.MULTI_LICENCE_BUSINESSES_SQL, True),
    ("licence_status_history", hist.licence_status_history, hist.LICENCE_STATUS_HISTORY_SQL, False),
    ("monthly_closures", hist.monthly_closures, hist.MONTHLY_CLOSURES_SQL, True),
    ("monthly_openings_by_category", hist.monthly_openings_by_category, hist.MONTHLY_OPENINGS_BY_CATEGORY_SQL, False),
    ("market_gap_by_month", hist.market_gap_by_month, hist.MARKET_GAP_BY_MONTH_SQL, False),
    ("business_survival", hist.business_survival, hist.BUSINESS_SURVIVAL_SQL, False),
    ("repair_rejected_records", q.repair_rejected_records, q.REPAIR_REJECTED_RECORDS_SQL, False),
    ("status_mix_by_city", hist.status_mix_by_city, hist.STATUS_MIX_BY_CITY_SQL, False),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, medium_dir, name, job, sql, ordered):
    assert_same_rows(job(spark, medium_dir), sql, medium_dir, ordered=ordered)


@pytest.mark.parametrize("name,job,sql,ordered", [c for c in CASES if c[0] in ("market_gap_by_month", "business_survival", "repair_rejected_records")])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, job, sql, ordered):
    assert_same_rows(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_current_upsert_matches_sql(spark, data_root, out_root, folder):
    landed_dir = f"{data_root}/{folder}"
    current = hist.licence_current_upsert(spark, landed_dir, out_root)
    assert_same_rows(current, hist.LICENCE_CURRENT_SQL, landed_dir)


def test_upsert_is_order_independent_and_idempotent(spark, small_dir, scratch):
    landed = Landed(spark, small_dir)
    classifier = Classifier.from_table(landed.naics_rules)
    batches = sorted(r.batch_id for r in landed.licence_feed.select("batch_id").distinct().collect())
    results = []
    for order in (batches, list(reversed(batches))):
        store = TableStore(spark, f"{scratch}/upsert-{order[0]}")
        for batch in order:
            hist.merge_into_current(store, history_ops.licence_versions(landed.licence_feed.where(f"batch_id = {batch}"), classifier))
        written = store.commits(hist.CURRENT_TABLE)
        hist.merge_into_current(store, history_ops.licence_versions(landed.licence_feed.where(f"batch_id = {order[0]}"), classifier))
        assert store.commits(hist.CURRENT_TABLE) == written  # merging a batch again writes nothing
        results.append(normalized(history_ops.current_view(hist.stored_current(store)).collect()))
    assert results[0] == results[1]
    direct = normalized(hist.current_licences(spark, small_dir).collect())
    assert results[0] == direct


def test_merges_at_the_same_time_keep_the_newest_version(spark, small_dir, out_root):
    """An older delivery is written after a newer one that it has not seen."""
    landed = Landed(spark, small_dir)
    versions = history_ops.licence_versions(landed.licence_feed, Classifier.from_table(landed.naics_rules))
    middle = versions.approxQuantile("record_id", [0.3, 0.6], 0.01)
    first, older, newer = (versions.where(c) for c in (f"record_id < {middle[0]}", f"record_id BETWEEN {middle[0]} AND {middle[1]}", f"record_id > {middle[1]}"))

    class Slow(TableStore):
        def add(self, name, df):
            hist.merge_into_current(TableStore(spark, out_root), newer)
            return super().add(name, df)

    hist.merge_into_current(TableStore(spark, out_root), first)
    hist.merge_into_current(Slow(spark, out_root), older)
    got = history_ops.current_view(hist.stored_current(TableStore(spark, out_root)))
    assert normalized(got.collect()) == normalized(hist.current_licences(spark, small_dir).collect())


def test_rule_coverage_matches_sql(spark, medium_dir):
    assert_same_rows(q.rule_coverage(spark, medium_dir), q.RULE_COVERAGE_SQL, medium_dir)


def test_history_merge_writes_only_new_versions(spark, medium_dir, scratch):
    feed = Landed(spark, medium_dir).licence_feed
    store = TableStore(spark, f"{scratch}/history-merge")
    later = feed.where(feed.batch_id == feed.agg({"batch_id": "max"}).first()[0])
    history_ops.merge_status_history(store, "h", feed.subtract(later))
    history_ops.merge_status_history(store, "h", later)  # a late delivery
    written = store.commits("h")
    merged = history_ops.history_view(history_ops.merge_status_history(store, "h", feed))
    assert len(written) == 2 and store.commits("h") == written
    assert_same_rows(merged, hist.LICENCE_STATUS_HISTORY_SQL, medium_dir)
