"""Data-quality jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapscope.config import UNICODE_WHITESPACE
from gapscope.operators import quality
from gapscope.operators.lookups import Classifier
from gapscope.sources.landed import PRIMARY_FEED, Landed


def clean_zip_codes(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How every distinct raw ZIP standardises to five digits, or is rejected."""
    return quality.clean_zip_codes(Landed(spark, landed_dir).licence_feed)


def classify_industries(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Category and deciding rule for every distinct raw industry code."""
    landed = Landed(spark, landed_dir)
    return quality.classify_industries(landed.licence_feed, Classifier.from_table(landed.naics_rules))


def parse_open_dates(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How every distinct raw licence start date parses."""
    return quality.parse_open_dates(Landed(spark, landed_dir).licence_feed)


def city_resolution(spark: SparkSession, landed_dir: str) -> DataFrame:
    """How every distinct raw city spelling normalises and resolves."""
    landed = Landed(spark, landed_dir)
    return quality.city_resolution(landed.licence_feed, landed.city_profiles)


def dedupe_exact_repeats(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row per landed record id (re-delivered copies removed)."""
    return quality.dedupe_exact_repeats(Landed(spark, landed_dir).licence_feed)


def late_records(spark: SparkSession, landed_dir: str, threshold_days: int = 7) -> DataFrame:
    """Records landing more than ``threshold_days`` after their last source change."""
    return quality.late_records(Landed(spark, landed_dir).licence_feed, threshold_days)


def feed_column_profile(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Null, blank and distinct counts of every landed feed column."""
    return quality.feed_column_profile(Landed(spark, landed_dir).licence_feed)


def batch_manifest_check(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Every requested batch reconciled with what arrived, with a verdict."""
    landed = Landed(spark, landed_dir)
    return quality.batch_manifest_check(landed.feed_batches, landed.licence_feed, landed.feed_pages, PRIMARY_FEED)


def multi_licence_businesses(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Businesses holding several licences, largest first."""
    return quality.multi_licence_businesses(Landed(spark, landed_dir).licence_feed)


def rule_coverage(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Landed rows decided by each classification rule, and by the default."""
    landed = Landed(spark, landed_dir)
    return quality.rule_coverage(landed.licence_feed, landed.naics_rules, Classifier.from_table(landed.naics_rules))


def repair_rejected_records(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Records that staging drops, with city and ZIP filled in from the licence's other versions."""
    landed = Landed(spark, landed_dir)
    return quality.repaired_records(landed.licence_feed, landed.city_profiles)


# Expected results as SQL (DuckDB dialect) over the landed tables.
_WS = "'" + UNICODE_WHITESPACE + "'"

CLEAN_ZIP_CODES_SQL = """
SELECT zip,
       CASE WHEN length(substr(regexp_replace(zip, '[^0-9]', '', 'g'), 1, 5)) = 5
            THEN substr(regexp_replace(zip, '[^0-9]', '', 'g'), 1, 5) END AS zip_code,
       COUNT(*)::BIGINT AS row_count
FROM licence_feed GROUP BY zip
"""

CLASSIFY_INDUSTRIES_SQL = f"""
SELECT naics_code, clean_code,
       (SELECT r.priority FROM naics_rules r
         WHERE (r.match_type = 'exact' AND clean_code = r.code_value)
            OR (r.match_type = 'prefix' AND starts_with(clean_code, r.code_value))
         ORDER BY r.priority LIMIT 1) AS matched_priority,
       COALESCE((SELECT r.category FROM naics_rules r
         WHERE (r.match_type = 'exact' AND clean_code = r.code_value)
            OR (r.match_type = 'prefix' AND starts_with(clean_code, r.code_value))
         ORDER BY r.priority LIMIT 1), 'Other Local Services') AS strategic_category,
       row_count
FROM (SELECT naics_code, trim(naics_code, {_WS}) AS clean_code, COUNT(*)::BIGINT AS row_count
      FROM licence_feed GROUP BY naics_code) c
"""

PARSE_OPEN_DATES_SQL = """
SELECT license_start_date,
       CAST(COALESCE(
         CASE WHEN regexp_matches(license_start_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?$')
              THEN try_strptime(substr(license_start_date, 1, 10), '%Y-%m-%d') END,
         CASE WHEN regexp_matches(license_start_date, '^[0-9]{8}$')
              THEN try_strptime(license_start_date, '%Y%m%d') END,
         CASE WHEN regexp_matches(license_start_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
              THEN try_strptime(license_start_date, '%m/%d/%Y') END) AS DATE) AS open_date,
       COUNT(*)::BIGINT AS row_count
FROM licence_feed GROUP BY license_start_date
"""

CITY_RESOLUTION_SQL = f"""
SELECT v.city, v.clean_city, p.city IS NOT NULL AS known, COALESCE(p.in_scope, false) AS in_scope, v.row_count
FROM (SELECT city, upper(trim(city, {_WS})) AS clean_city, COUNT(*)::BIGINT AS row_count
      FROM licence_feed GROUP BY city) v
LEFT JOIN city_profiles p ON p.city = v.clean_city
"""

DEDUPE_EXACT_REPEATS_SQL = "SELECT DISTINCT * FROM licence_feed"

LATE_RECORDS_SQL = """
SELECT DISTINCT record_id, license_number, batch_id, fetched_at, source_updated_at,
       (epoch_us(fetched_at) - epoch_us(source_updated_at)) / 3600000000.0 AS lateness_hours
FROM licence_feed
WHERE source_updated_at IS NOT NULL
  AND epoch_us(fetched_at) - epoch_us(source_updated_at) > 604800000000
"""

FEED_COLUMN_PROFILE_SQL = f"""
SELECT column_name, null_count, blank_count, distinct_count FROM (
  SELECT 1 AS o, 'record_id' AS column_name, COUNT(*) FILTER (WHERE record_id IS NULL) AS null_count, 0 AS blank_count, COUNT(DISTINCT record_id) AS distinct_count FROM licence_feed
  UNION ALL SELECT 2, 'batch_id', COUNT(*) FILTER (WHERE batch_id IS NULL), 0, COUNT(DISTINCT batch_id) FROM licence_feed
  UNION ALL SELECT 3, 'fetched_at', COUNT(*) FILTER (WHERE fetched_at IS NULL), 0, COUNT(DISTINCT fetched_at) FROM licence_feed
  UNION ALL SELECT 4, 'source_updated_at', COUNT(*) FILTER (WHERE source_updated_at IS NULL), 0, COUNT(DISTINCT source_updated_at) FROM licence_feed
""" + "\n".join(
    f"  UNION ALL SELECT {i}, '{c}', COUNT(*) FILTER (WHERE {c} IS NULL), "
    f"COUNT(*) FILTER (WHERE trim({c}, {_WS}) = ''), COUNT(DISTINCT {c}) FROM licence_feed"
    for i, c in enumerate(
        [
            "license_number",
            "ubi",
            "trade_name",
            "business_legal_name",
            "city",
            "zip",
            "naics_code",
            "naics_description",
            "license_start_date",
            "license_status",
        ],
        start=5,
    )
) + """
) p ORDER BY o
"""

BATCH_MANIFEST_CHECK_SQL = """
WITH feed AS (
  SELECT batch_id, COUNT(*) AS n, COUNT(*) - COUNT(DISTINCT record_id) AS rep FROM licence_feed GROUP BY batch_id
),
pages AS (
  SELECT batch_id, body, MIN(page_id) AS first_page, COUNT(*) AS copies,
         COALESCE(CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END, 0) AS objects
  FROM feed_pages GROUP BY batch_id, body
),
portal AS (
  SELECT batch_id, SUM(objects * copies) AS n, SUM(objects * (copies - 1)) AS rep FROM pages GROUP BY batch_id
),
joined AS (
  SELECT b.batch_id, b.source, b.declared_records, b.landed_at, b.http_status,
         CASE WHEN b.source = 'primary_feed' THEN COALESCE(f.n, 0) ELSE COALESCE(p.n, 0) END::BIGINT AS received_records,
         CASE WHEN b.source = 'primary_feed' THEN COALESCE(f.rep, 0) ELSE COALESCE(p.rep, 0) END::BIGINT AS repeated_records
  FROM feed_batches b LEFT JOIN feed f USING (batch_id) LEFT JOIN portal p USING (batch_id)
)
SELECT batch_id, source, declared_records, received_records, repeated_records,
       CASE WHEN landed_at IS NULL OR http_status <> 200 THEN 'failed'
            WHEN declared_records IS NULL THEN 'unreported'
            WHEN received_records - repeated_records < declared_records THEN 'short'
            WHEN received_records - repeated_records > declared_records THEN 'excess'
            ELSE 'ok' END AS verdict
FROM joined
"""

MULTI_LICENCE_BUSINESSES_SQL = f"""
SELECT ubi, COUNT(DISTINCT license_number)::BIGINT AS licence_count,
       COUNT(DISTINCT upper(trim(city, {_WS})))::BIGINT AS city_count
FROM (SELECT trim(ubi, {_WS}) AS ubi, license_number, city FROM licence_feed) f
WHERE ubi IS NOT NULL
GROUP BY ubi HAVING COUNT(DISTINCT license_number) >= 2
ORDER BY licence_count DESC, ubi
"""

RULE_COVERAGE_SQL = f"""
WITH codes AS (
  SELECT trim(naics_code, {_WS}) AS clean_code, COUNT(*) AS n FROM licence_feed GROUP BY naics_code
),
decided AS (
  SELECT (SELECT r.priority FROM naics_rules r
           WHERE (r.match_type = 'exact' AND clean_code = r.code_value)
              OR (r.match_type = 'prefix' AND starts_with(clean_code, r.code_value))
           ORDER BY r.priority LIMIT 1) AS p, n
  FROM codes
),
per_rule AS (SELECT p, SUM(n) AS matched_rows, COUNT(*) AS distinct_codes FROM decided GROUP BY p)
SELECT COALESCE(r.priority, x.p) AS priority, r.match_type, r.code_value,
       COALESCE(r.category, 'Other Local Services') AS category,
       COALESCE(x.matched_rows, 0)::BIGINT AS matched_rows, COALESCE(x.distinct_codes, 0)::BIGINT AS distinct_codes
FROM naics_rules r FULL OUTER JOIN per_rule x ON r.priority IS NOT DISTINCT FROM x.p
"""

REPAIR_REJECTED_RECORDS_SQL = f"""
WITH r AS (
  SELECT DISTINCT f.record_id, f.license_number, f.source_updated_at, f.fetched_at, p.city, p.in_scope,
         CASE WHEN length(regexp_replace(zip, '[^0-9]', '', 'g')) >= 5
              THEN substr(regexp_replace(zip, '[^0-9]', '', 'g'), 1, 5) END AS zip
  FROM licence_feed f LEFT JOIN city_profiles p ON p.city = upper(trim(f.city, {_WS}))
),
z AS (
  SELECT *, first_value(zip IGNORE NULLS) OVER w AS other_zip, first_value(city IGNORE NULLS) OVER w AS other_city
  FROM r WINDOW w AS (PARTITION BY license_number
    ORDER BY source_updated_at DESC NULLS LAST, fetched_at DESC, record_id DESC
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
),
c AS (
  SELECT *, (SELECT MIN(p.city) FROM city_profiles p WHERE list_contains(p.zip_codes, COALESCE(zip, other_zip))
             HAVING COUNT(*) = 1) AS zip_city
  FROM z WHERE zip IS NULL OR in_scope IS NOT TRUE
)
SELECT record_id, license_number, COALESCE(c.city, other_city, zip_city) AS city,
       CASE WHEN c.city IS NOT NULL THEN 'own' WHEN other_city IS NOT NULL THEN 'licence'
            WHEN zip_city IS NOT NULL THEN 'lookup' END AS city_source,
       COALESCE(zip, other_zip) AS zip_code,
       CASE WHEN zip IS NOT NULL THEN 'own' WHEN other_zip IS NOT NULL THEN 'licence' END AS zip_source,
       CASE WHEN NOT p.in_scope THEN 'out_of_scope' WHEN p.in_scope AND COALESCE(zip, other_zip) IS NOT NULL
            THEN 'repaired' ELSE 'unrepaired' END AS outcome
FROM c LEFT JOIN city_profiles p ON p.city = COALESCE(c.city, other_city, zip_city)
"""
