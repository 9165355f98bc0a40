"""Licence-history jobs: current state, status intervals and trends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscope.config import UNICODE_WHITESPACE
from gapscope.operators import history, trends
from gapscope.operators.lookups import Classifier
from gapscope.sources.landed import Landed
from gapscope.sources.store import MERGE_AFTER, TableStore

CURRENT_TABLE = "licence_current"
HISTORY_TABLE = "licence_status_history"


def stored_current(store: TableStore) -> DataFrame:
    """The stored current-licence table.

    The newest version of a licence wins by its own dates, not by when it was written, so
    merges that run at the same time cannot undo each other.
    """
    return history.merge_current(store.read(CURRENT_TABLE))


def merge_into_current(store: TableStore, versions: DataFrame) -> DataFrame:
    """Merge landed versions into the stored current-licence table (created when
    missing).  Only licences whose state changes are written."""
    if not store.commits(CURRENT_TABLE):
        store.add(CURRENT_TABLE, history.merge_current(versions))
        return stored_current(store)
    stored = stored_current(store)

    def state(rows: DataFrame) -> DataFrame:
        seen = F.sort_array(history.VERSION_IDS)
        values = [seen if c == history.VERSION_IDS else F.col(c) for c in stored.columns]
        return rows.select("license_number", F.sha2(F.to_json(F.struct(*values)), 256).alias("_state"))

    touched = stored.join(versions.select("license_number"), "license_number", "left_semi")
    merged = history.merge_current(touched, versions).select(stored.columns)
    changed = state(merged).join(state(touched), ["license_number", "_state"], "left_anti")
    changes = merged.join(changed, "license_number", "left_semi").select(stored.columns)
    if not changes.isEmpty():
        store.add(CURRENT_TABLE, changes)
        written = store.commits(CURRENT_TABLE)
        if len(written) > MERGE_AFTER:
            store.merge(CURRENT_TABLE, history.merge_current(store.read_versions(CURRENT_TABLE, written)), written)
    return stored_current(store)


def licence_current_upsert(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Merge every landed batch into the current-licence table and return it."""
    landed = Landed(spark, landed_dir)
    versions = history.licence_versions(landed.licence_feed, Classifier.from_table(landed.naics_rules))
    current = merge_into_current(TableStore(spark, output_root, landed_dir), versions)
    return history.current_view(current)


def current_licences(
    spark: SparkSession, landed_dir: str, columns: Sequence[str] = history.CURRENT_COLUMNS
) -> DataFrame:
    """Current state of every licence, computed directly from the landed rows."""
    landed = Landed(spark, landed_dir)
    versions = history.licence_versions(landed.licence_feed, Classifier.from_table(landed.naics_rules))
    return history.current_view(history.merge_current(versions, columns=columns))


def licence_status_history(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Merge the landed versions into the status-history table (writing only
    new versions) and return every licence's validity intervals."""
    store = TableStore(spark, output_root, landed_dir)
    return history.history_view(history.merge_status_history(store, HISTORY_TABLE, Landed(spark, landed_dir).licence_feed))


def monthly_closures(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Licences moving to CLOSED per month, from their ordered versions."""
    return history.monthly_closures(history.status_history(Landed(spark, landed_dir).licence_feed))


def monthly_openings_by_category(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Licence openings per month, city and category, each licence at its latest state."""
    landed = Landed(spark, landed_dir)
    return history.monthly_openings_by_category(current_licences(spark, landed_dir), landed.city_profiles)


def market_turnover(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Licensed businesses that started, stopped and were trading, by month, city and category."""
    landed = Landed(spark, landed_dir)
    current = current_licences(spark, landed_dir, ["license_number", "city", "strategic_category", "open_date"])
    return trends.market_turnover(history.status_history(landed.licence_feed), current, landed.city_profiles)


def unmet_demand(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How many more businesses of each category a ZIP's residents would carry."""
    landed = Landed(spark, landed_dir)
    classifier = Classifier.from_table(landed.naics_rules)
    return trends.unmet_demand(landed.licence_feed, landed.city_profiles, landed.table("zip_profiles"), classifier)


def status_mix_by_city(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Current licences per status in every in-scope city, with shares."""
    landed = Landed(spark, landed_dir)
    return history.status_mix_by_city(current_licences(spark, landed_dir), landed.city_profiles)


def market_gap_by_month(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Market scores per month of licence start: how saturation changes over time."""
    landed = Landed(spark, landed_dir)
    classifier = Classifier.from_table(landed.naics_rules)
    licences = trends.dated_licences(landed.licence_feed, landed.city_profiles, classifier)
    return trends.market_gap_by_month(licences, landed.city_profiles)


def business_survival(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Share of licensed businesses still open at every age, per category."""
    landed = Landed(spark, landed_dir)
    classifier = Classifier.from_table(landed.naics_rules)
    return trends.business_survival(landed.licence_feed, landed.city_profiles, classifier)


# Expected results as SQL (DuckDB dialect) over the landed tables.
_WS = "'" + UNICODE_WHITESPACE + "'"

LICENCE_CURRENT_SQL = f"""
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY license_number
              ORDER BY source_updated_at DESC NULLS LAST, fetched_at DESC, record_id DESC) AS rn,
         COUNT(DISTINCT record_id) OVER (PARTITION BY license_number) AS version_count
  FROM licence_feed
),
w AS (SELECT * FROM v WHERE rn = 1),
c AS (
  SELECT license_number, record_id, fetched_at, source_updated_at,
         trim(ubi, {_WS}) AS ubi, trim(trade_name, {_WS}) AS business_name,
         upper(trim(city, {_WS})) AS city, trim(naics_code, {_WS}) AS naics_code,
         license_start_date, upper(trim(license_status, {_WS})) AS status, version_count
  FROM w
)
SELECT license_number, record_id, fetched_at, source_updated_at, ubi, business_name, city, naics_code,
       COALESCE((SELECT r.category FROM naics_rules r
                 WHERE (r.match_type = 'exact' AND c.naics_code = r.code_value)
                    OR (r.match_type = 'prefix' AND starts_with(c.naics_code, r.code_value))
                 ORDER BY r.priority LIMIT 1), 'Other Local Services') AS strategic_category,
       CAST(COALESCE(
         CASE WHEN regexp_matches(license_start_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?)?$')
              THEN try_strptime(substr(license_start_date, 1, 10), '%Y-%m-%d') END,
         CASE WHEN regexp_matches(license_start_date, '^[0-9]{{8}}$')
              THEN try_strptime(license_start_date, '%Y%m%d') END,
         CASE WHEN regexp_matches(license_start_date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
              THEN try_strptime(license_start_date, '%m/%d/%Y') END) AS TIMESTAMP) AS open_date,
       status, version_count::BIGINT AS version_count
FROM c
"""

LICENCE_STATUS_HISTORY_SQL = f"""
WITH v AS (
  SELECT DISTINCT record_id, license_number, fetched_at, source_updated_at,
         upper(trim(license_status, {_WS})) AS status
  FROM licence_feed WHERE source_updated_at IS NOT NULL
)
SELECT license_number,
       row_number() OVER w::INTEGER AS version_no,
       record_id, status,
       source_updated_at AS valid_from,
       lead(source_updated_at) OVER w AS valid_to,
       lead(record_id) OVER w IS NULL AS is_current
FROM v
WINDOW w AS (PARTITION BY license_number ORDER BY source_updated_at, fetched_at, record_id)
"""

MONTHLY_CLOSURES_SQL = f"""
WITH h AS ({LICENCE_STATUS_HISTORY_SQL}),
c AS (
  SELECT valid_from, status, lag(status) OVER (PARTITION BY license_number ORDER BY version_no) AS prev FROM h
)
SELECT CAST(date_trunc('month', valid_from) AS DATE) AS month, COUNT(*)::BIGINT AS closures
FROM c WHERE status = 'CLOSED' AND (prev IS NULL OR prev <> 'CLOSED')
GROUP BY 1 ORDER BY 1
"""

MONTHLY_OPENINGS_BY_CATEGORY_SQL = f"""
WITH cur AS ({LICENCE_CURRENT_SQL})
SELECT cur.city, strategic_category, CAST(date_trunc('month', open_date) AS DATE) AS open_month,
       COUNT(*)::BIGINT AS opened_count
FROM cur JOIN city_profiles p ON p.city = cur.city AND p.in_scope
WHERE open_date IS NOT NULL
GROUP BY 1, 2, 3
"""

STATUS_MIX_BY_CITY_SQL = f"""
WITH cur AS ({LICENCE_CURRENT_SQL}),
s AS (
  SELECT cur.city, status, COUNT(*) AS licence_count
  FROM cur JOIN city_profiles p ON p.city = cur.city AND p.in_scope
  GROUP BY 1, 2
)
SELECT city, status, licence_count::BIGINT AS licence_count,
       licence_count / SUM(licence_count) OVER (PARTITION BY city) AS share
FROM s
"""

MARKET_GAP_BY_MONTH_SQL = f"""
WITH cur AS ({LICENCE_CURRENT_SQL}),
l AS (
  SELECT cur.city, substr(regexp_replace(f.zip, '[^0-9]', '', 'g'), 1, 5) AS zip_code, strategic_category,
         CAST(date_trunc('month', open_date) AS DATE) AS start_month, COALESCE(p.population, 0) AS pop
  FROM cur JOIN (SELECT DISTINCT record_id, zip FROM licence_feed) f ON f.record_id = cur.record_id
  JOIN city_profiles p ON p.city = cur.city AND p.in_scope
  WHERE open_date IS NOT NULL AND length(regexp_replace(f.zip, '[^0-9]', '', 'g')) >= 5
),
months AS (SELECT DISTINCT strategic_category, start_month AS open_month FROM l),
cells AS (
  SELECT open_month, city, zip_code, strategic_category, COUNT(*) AS n,
         COUNT(*) FILTER (start_month = open_month) AS opened, MIN(pop) AS pop
  FROM months JOIN l USING (strategic_category) WHERE start_month <= open_month GROUP BY ALL
),
scored AS (SELECT *, AVG(n) OVER (PARTITION BY strategic_category, open_month) AS avg FROM cells)
SELECT open_month, city, zip_code, strategic_category, opened AS opened_count, n AS competitor_count,
       pop AS estimated_population,
       round(avg * 100.0) / 100.0 AS regional_avg_count,
       round(n::DOUBLE / avg * 1000.0) / 1000.0 AS msi_score,
       round(pop::DOUBLE / (n + 1)::DOUBLE * 10.0) / 10.0 AS opportunity_score,
       round(n::DOUBLE / NULLIF(pop, 0)::DOUBLE * 10000.0 * 100.0) / 100.0 AS density_per_10k,
       CASE WHEN n::DOUBLE / avg < 0.8 THEN 'High Opportunity'
            WHEN n::DOUBLE / avg <= 1.2 THEN 'Balanced Market' ELSE 'Highly Saturated' END AS market_gap_status
FROM scored WHERE opened > 0
"""

BUSINESS_SURVIVAL_SQL = f"""
WITH cur AS ({LICENCE_CURRENT_SQL}), h AS ({LICENCE_STATUS_HISTORY_SQL}),
l AS (
  SELECT license_number, MIN(CAST(valid_from AS DATE)) AS seen,
         MIN(CAST(valid_from AS DATE)) FILTER (status = 'CLOSED') AS closed_on,
         COALESCE(bool_or(version_no = 1 AND status = 'CLOSED'), FALSE) AS starts_closed
  FROM h GROUP BY license_number
),
a AS (
  SELECT strategic_category, closed_on,
         floor((seen - CAST(open_date AS DATE)) / 365.25)::INTEGER AS first_age,
         floor((COALESCE(closed_on, DATE '2027-01-01') - CAST(open_date AS DATE)) / 365.25)::INTEGER AS last_age
  FROM cur JOIN l USING (license_number) JOIN city_profiles p ON p.city = cur.city AND p.in_scope
  WHERE NOT starts_closed AND seen >= CAST(open_date AS DATE)
),
r AS (
  SELECT strategic_category, age_years, COUNT(*) AS at_risk,
         COUNT(*) FILTER (closed_on IS NOT NULL AND last_age = age_years) AS closed
  FROM a JOIN (SELECT unnest(range(0, 1000))::INTEGER AS age_years) ON age_years BETWEEN first_age AND last_age
  GROUP BY strategic_category, age_years
)
SELECT strategic_category, age_years, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY strategic_category ORDER BY age_years) AS survival
FROM r
"""

MARKET_TURNOVER_SQL = f"""
WITH cur AS ({LICENCE_CURRENT_SQL}), h AS ({LICENCE_STATUS_HISTORY_SQL}),
v AS (
  SELECT license_number, cur.city, strategic_category, version_no, COALESCE(h.status = 'ACTIVE', FALSE) AS trades,
         CAST(date_trunc('month', CASE WHEN version_no = 1 THEN LEAST(CAST(valid_from AS DATE), CAST(open_date AS DATE))
                                       ELSE CAST(valid_from AS DATE) END) AS DATE) AS month
  FROM h JOIN cur USING (license_number) JOIN city_profiles p ON p.city = cur.city AND p.in_scope
),
e AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY license_number, month ORDER BY version_no DESC) = 1),
c AS (SELECT *, COALESCE(lag(trades) OVER (PARTITION BY license_number ORDER BY month), FALSE) AS traded FROM e),
m AS (
  SELECT city, strategic_category, month, COUNT(*) FILTER (trades AND NOT traded) AS started_count,
         COUNT(*) FILTER (traded AND NOT trades) AS stopped_count
  FROM c GROUP BY ALL
)
SELECT *, (SUM(started_count - stopped_count) OVER (PARTITION BY city, strategic_category ORDER BY month))::BIGINT AS trading_count
FROM m WHERE started_count + stopped_count > 0
"""

UNMET_DEMAND_SQL = f"""
WITH cur AS ({LICENCE_CURRENT_SQL}),
n AS (
  SELECT substr(regexp_replace(f.zip, '[^0-9]', '', 'g'), 1, 5) AS zip_code, strategic_category, COUNT(*) AS n
  FROM cur JOIN (SELECT DISTINCT record_id, zip FROM licence_feed) f ON f.record_id = cur.record_id
  WHERE status = 'ACTIVE' AND length(regexp_replace(f.zip, '[^0-9]', '', 'g')) >= 5
  GROUP BY ALL
),
z AS (
  SELECT zip_code, population FROM zip_profiles
  WHERE population > 0 AND zip_code IN (SELECT unnest(zip_codes) FROM city_profiles WHERE in_scope)
),
c AS (SELECT category AS strategic_category FROM naics_rules UNION SELECT 'Other Local Services'),
g AS (
  SELECT z.zip_code, c.strategic_category, COALESCE(n.n, 0)::BIGINT AS competitor_count, population AS zip_population
  FROM z CROSS JOIN c LEFT JOIN n ON n.zip_code = z.zip_code AND n.strategic_category = c.strategic_category
),
e AS (
  SELECT *, SUM(competitor_count) OVER w / SUM(zip_population) OVER w * zip_population AS expected_count
  FROM g WINDOW w AS (PARTITION BY strategic_category)
)
SELECT *, round((expected_count - competitor_count) * 10.0) / 10.0 AS shortfall FROM e
"""
