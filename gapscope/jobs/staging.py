"""Staging jobs over the primary licence feed."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gapscope.config import UNICODE_WHITESPACE
from gapscope.jobs.common import Inputs, log
from gapscope.operators import staging as stg
from gapscope.sources.landed import Landed
from gapscope.sources.store import TableStore

STAGING_TABLE = "staging"
QUARANTINE_TABLE = "rejected_records"
STAGING_AUDIT_TABLE = "staging_audit"
STAGING_CATEGORY_TABLE = "staging_category_counts"


@dataclass
class StagingReport:
    received: int = 0
    dropped_unknown_city: int = 0
    dropped_bad_zip: int = 0
    kept: int = 0
    per_category: dict[str, int] = field(default_factory=dict)

    @property
    def dropped(self) -> int:
        return self.dropped_unknown_city + self.dropped_bad_zip


def write_staging(
    spark: SparkSession, inputs: Inputs, store: TableStore, feed: DataFrame | None = None
) -> tuple[DataFrame, StagingReport]:
    """Stage the feed and replace the staging table, counting everything in the
    same pass: received/dropped/kept and rows per category are observed while the
    rows are written, so reporting costs no extra scan."""
    audit = Observation("staging_audit")
    reason = F.col("drop_reason")
    assessed = inputs.assessed_feed(feed).observe(
        audit,
        F.count(F.lit(1)).alias("received"),
        F.count_if(reason == F.lit(stg.UNKNOWN_CITY)).alias("dropped_unknown_city"),
        F.count_if(reason == F.lit(stg.BAD_ZIP)).alias("dropped_bad_zip"),
        F.count_if(reason.isNull()).alias("kept"),
    )
    staged = stg.kept_rows(assessed, inputs.classifier)
    categories = sorted({r.category for r in inputs.classifier.rules} | {inputs.classifier.default})
    per_cat = Observation("category_breakdown")
    staged = staged.observe(
        per_cat,
        *[F.count_if(F.col("strategic_category") == F.lit(c)).alias(f"c{i}") for i, c in enumerate(categories)],
    )
    written = store.replace(STAGING_TABLE, staged)
    metrics = audit.get
    report = StagingReport(
        received=metrics["received"],
        dropped_unknown_city=metrics["dropped_unknown_city"],
        dropped_bad_zip=metrics["dropped_bad_zip"],
        kept=metrics["kept"],
    )
    counts = per_cat.get
    report.per_category = {c: counts[f"c{i}"] for i, c in enumerate(categories) if counts[f"c{i}"]}
    log.info(
        "staging: received %d, dropped %d (unknown city %d, bad zip %d), kept %d",
        report.received,
        report.dropped,
        report.dropped_unknown_city,
        report.dropped_bad_zip,
        report.kept,
    )
    for category, n in sorted(report.per_category.items(), key=lambda kv: (-kv[1], kv[0])):
        log.info("staging: %-40s %d", category, n)
    # The same figures as small tables next to the staging table.
    audit_row = [(report.received, report.dropped, report.dropped_unknown_city, report.dropped_bad_zip, report.kept)]
    store.replace(
        STAGING_AUDIT_TABLE,
        spark.createDataFrame(
            audit_row,
            "received bigint, dropped bigint, dropped_unknown_city bigint, dropped_bad_zip bigint, kept bigint",
        ).coalesce(1),
    )
    per_category = sorted(report.per_category.items(), key=lambda kv: (-kv[1], kv[0]))
    store.replace(
        STAGING_CATEGORY_TABLE,
        spark.createDataFrame(per_category, "strategic_category string, record_count bigint").coalesce(1),
    )
    return written, report


def stage_licence_feed(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Stage the primary feed: write the staging table (replacing any earlier one),
    report received/dropped/kept and rows per category, and return the table."""
    written, _ = write_staging(spark, Inputs.load(spark, landed_dir), TableStore(spark, output_root, landed_dir))
    return written


def staging_audit(spark: SparkSession, landed_dir: str) -> DataFrame:
    """One row accounting for every landed row: received = dropped + kept."""
    return stg.staging_audit(Inputs.load(spark, landed_dir).assessed_feed())


def rejected_records(spark: SparkSession, landed_dir: str, output_root: str | None = None) -> DataFrame:
    """Write the rows staging drops to a quarantine table and return it."""
    inputs = Inputs.load(spark, landed_dir)
    rejected = stg.rejected_records(inputs.landed.licence_feed, inputs.cities)
    return TableStore(spark, output_root, landed_dir).replace(QUARANTINE_TABLE, rejected)


def category_breakdown(spark: SparkSession, landed_dir: str) -> DataFrame:
    """Staged rows per category, largest first."""
    return stg.category_breakdown(Inputs.load(spark, landed_dir).staged_feed())


def capped_city_extract(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The original source-side extract: allow-listed raw cities, first 50,000 ids."""
    landed = Landed(spark, landed_dir)
    return stg.capped_city_extract(landed.licence_feed, landed.city_profiles)


# Expected results as SQL (DuckDB dialect) over the landed tables registered as
# views under their own names.  Tests run it next to the Spark jobs and compare.
_WS = "'" + UNICODE_WHITESPACE + "'"


def staged_sql(source: str, ids: str, key: str) -> str:
    """Staged rows over any ``source`` query exposing the raw role columns ubi,
    trade_name, city, zip, naics_code, naics_description, license_start_date and
    license_status; ``ids`` are kept in front and ``key`` seeds the coordinates."""
    return f"""
SELECT {ids}, ubi, business_name, s.city, zip_code,
       c.centroid_lat + ((('0x' || substr(h, 1, 8))::UBIGINT::DOUBLE / 4294967296.0) * 2.0 - 1.0) * 0.004 AS latitude,
       c.centroid_lon + ((('0x' || substr(h, 9, 8))::UBIGINT::DOUBLE / 4294967296.0) * 2.0 - 1.0) * 0.004 AS longitude,
       naics_code, naics_description,
       COALESCE((SELECT r.category FROM naics_rules r
                 WHERE (r.match_type = 'exact' AND s.naics_code = r.code_value)
                    OR (r.match_type = 'prefix' AND starts_with(s.naics_code, r.code_value))
                 ORDER BY r.priority LIMIT 1), 'Other Local Services') AS strategic_category,
       open_date, status
FROM (
  SELECT {ids},
         trim(ubi, {_WS}) AS ubi,
         trim(trade_name, {_WS}) AS business_name,
         upper(trim(city, {_WS})) AS city,
         CASE WHEN length(substr(regexp_replace(zip, '[^0-9]', '', 'g'), 1, 5)) = 5
              THEN substr(regexp_replace(zip, '[^0-9]', '', 'g'), 1, 5) END AS zip_code,
         trim(naics_code, {_WS}) AS naics_code,
         trim(naics_description, {_WS}) AS naics_description,
         CAST(COALESCE(
           CASE WHEN regexp_matches(license_start_date, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(T[0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}}([.][0-9]{{1,9}})?)?)?$')
                THEN try_strptime(substr(license_start_date, 1, 10), '%Y-%m-%d') END,
           CASE WHEN regexp_matches(license_start_date, '^[0-9]{{8}}$')
                THEN try_strptime(license_start_date, '%Y%m%d') END,
           CASE WHEN regexp_matches(license_start_date, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$')
                THEN try_strptime(license_start_date, '%m/%d/%Y') END) AS TIMESTAMP) AS open_date,
         upper(trim(license_status, {_WS})) AS status,
         md5('42:' || {key}) AS h
  FROM ({source}) raw
) s JOIN city_profiles c ON c.city = s.city AND c.in_scope
WHERE s.zip_code IS NOT NULL
"""


STAGED_ROWS_SQL = staged_sql("SELECT * FROM licence_feed", "record_id", "CAST(record_id AS VARCHAR)")

STAGING_AUDIT_SQL = f"""
WITH a AS (
  SELECT CASE WHEN c.city IS NULL THEN 'unknown_city'
              WHEN length(substr(regexp_replace(f.zip, '[^0-9]', '', 'g'), 1, 5)) < 5 OR f.zip IS NULL THEN 'bad_zip' END AS reason
  FROM licence_feed f LEFT JOIN city_profiles c
    ON c.city = upper(trim(f.city, {_WS})) AND c.in_scope
)
SELECT COUNT(*)::BIGINT AS received, COUNT(reason)::BIGINT AS dropped,
       COUNT(*) FILTER (WHERE reason = 'unknown_city')::BIGINT AS dropped_unknown_city,
       COUNT(*) FILTER (WHERE reason = 'bad_zip')::BIGINT AS dropped_bad_zip,
       COUNT(*) FILTER (WHERE reason IS NULL)::BIGINT AS kept
FROM a
"""

REJECTED_RECORDS_SQL = f"""
SELECT f.record_id, f.license_number, f.city, f.zip,
       CASE WHEN c.city IS NULL THEN 'unknown_city' ELSE 'bad_zip' END AS reason
FROM licence_feed f LEFT JOIN city_profiles c
  ON c.city = upper(trim(f.city, {_WS})) AND c.in_scope
WHERE c.city IS NULL OR f.zip IS NULL
   OR length(substr(regexp_replace(f.zip, '[^0-9]', '', 'g'), 1, 5)) < 5
"""

CATEGORY_BREAKDOWN_SQL = f"""
SELECT strategic_category, COUNT(*)::BIGINT AS record_count
FROM ({STAGED_ROWS_SQL}) staged
GROUP BY strategic_category
ORDER BY record_count DESC, strategic_category
"""

CAPPED_CITY_EXTRACT_SQL = """
SELECT * FROM licence_feed
WHERE city IN (SELECT city FROM city_profiles WHERE in_scope)
ORDER BY record_id LIMIT 50000
"""
