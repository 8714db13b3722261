"""Collection jobs: plan, skip, classify and land recorded API responses.

Recorded calls (``aq_responses``) stand for the provider's answers; the live poller and the
history loader become joins over them. Landing writes below a store folder: responses are
classified and staged once, then raw rows and manifest entries are committed together. Jobs given
the same ``store_root`` again skip what it already holds, also while others are landing there;
without one they start a fresh store.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstar.functions import strip_ws
from airstar.operators import clean as clean_ops
from airstar.operators import coverage as C
from airstar.operators import ingest as I
from airstar.operators.history import closed_landings
from airstar.plans.history import read_repaired_manifest
from airstar.schemas import CLEAN_COLUMNS, LANDED_ROWS, MEASURES
from airstar.session import workspace
from airstar.sources import api, landing, tables
from airstar.sources import warehouse as store


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.fetch_outcomes(tables.responses(spark, tables_dir))


def flatten_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.flatten_payload(tables.responses(spark, tables_dir))


def call_errors_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.call_errors_by_city(tables.responses(spark, tables_dir))


def latest_live_round(responses: DataFrame) -> datetime:
    """The instant of the latest live round recorded: its run date at its hour label."""
    live = responses.filter(F.col("start_ts").isNull() & F.col("label").rlike(r"^\d{2}h$"))
    hour = F.substring("label", 1, 2).cast("int")
    instant = F.timestamp_seconds(F.unix_date("run_date").cast("long") * 86400 + hour * 3600)
    latest = live.agg(F.max(F.unix_seconds(instant)).alias("t")).first().t
    if latest is None:
        raise ValueError("no live round recorded")
    return datetime.fromtimestamp(latest, tz=timezone.utc)


def poll_plan(spark: SparkSession, tables_dir: str, as_of: datetime | None = None) -> DataFrame:
    """Work items of the live round at ``as_of`` (default: the latest recorded round)."""
    when = as_of or latest_live_round(tables.responses(spark, tables_dir))
    return I.poll_plan(tables.locations(spark, tables_dir), when)


def month_chunks(spark: SparkSession, tables_dir: str) -> DataFrame:
    chunks = I.month_chunks(tables.backfill_ranges(spark, tables_dir))
    return chunks.select("range_id", "label", "chunk_start", "chunk_end")


def backfill_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.backfill_plan(tables.backfill_ranges(spark, tables_dir), tables.locations(spark, tables_dir))


def skip_landed(spark: SparkSession, tables_dir: str) -> DataFrame:
    items = tables.responses(spark, tables_dir).select("run_date", "city", "label").distinct()
    return I.skip_landed(items, tables.manifest(spark, tables_dir))


def manifest_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing keys whose raw row count differs from the manifest's record of them."""
    raw = (
        tables.raw_readings(spark, tables_dir)
        .select("run_date", strip_ws("city").alias("city"), "label")
        .groupBy("run_date", "city", "label")
        .agg(F.count(F.lit(1)).alias("raw_rows"))
    )
    recorded = (
        tables.manifest(spark, tables_dir).distinct()
        .groupBy("run_date", "city", "label")
        .agg(F.sum("n_rows").alias("manifest_rows"))
    )
    joined = raw.join(recorded, ["run_date", "city", "label"], "full_outer")
    raw_rows = F.coalesce("raw_rows", F.lit(0)).cast("long")
    return joined.select(
        "run_date", "city", "label", raw_rows.alias("raw_rows"),
        F.col("manifest_rows").cast("long").alias("manifest_rows"),
    ).filter(F.col("manifest_rows").isNull() | (F.col("manifest_rows") != F.col("raw_rows")))


def land_pending(
    spark: SparkSession, calls: DataFrame, manifest: DataFrame, seen: landing.Snapshot,
    landed_at: datetime | None = None,
) -> DataFrame:
    """Land every distinct call whose landing key is not in ``manifest``.

    Responses are classified and staged once; ok calls' entries land with one manifest entry per
    ok call, empty ones included. Returns the rows of those calls.
    """
    batch = uuid.uuid4().hex[:12]
    pending = I.distinct_calls(I.skip_landed(calls, manifest))
    classified = landing.stage(
        I.classify(pending).drop("body"), f"{seen.root}/{landing.STAGING_DIR}/{batch}"
    )
    rows = landing.stage(
        I.flatten(classified).select(*LANDED_ROWS.fieldNames()),
        f"{seen.root}/staged_rows/{batch}",
    )
    ok_calls = classified.filter(F.col("status") == "ok")
    stamp = landed_at or datetime.now(timezone.utc)
    landing.commit(spark, seen, rows, I.manifest_entries(ok_calls, rows, stamp))
    return rows


def known_landings(spark: SparkSession, tables_dir: str, seen: landing.Snapshot, items: DataFrame,
                   repaired_root: str | None = None) -> DataFrame:
    """Manifest entries of the tables and, for the run dates of ``items``, of the store.

    The repaired manifest below ``repaired_root``, if given, takes the place of the tables' own.
    """
    stored = landing.read_manifest(spark, seen, landing.run_dates(items) if seen.batches else None)
    if repaired_root is None:
        return tables.manifest(spark, tables_dir).unionByName(stored)
    return closed_landings(read_repaired_manifest(spark, repaired_root)).unionByName(stored)


def land_responses(spark: SparkSession, tables_dir: str, store_root: str | None = None,
                   repaired_root: str | None = None) -> DataFrame:
    """Land all recorded calls not landed yet; returns the rows landed.

    With the folder of a repaired manifest, calls whose landed rows were lost land again.
    """
    seen = landing.snapshot(spark, store_root or workspace(spark, "landing"))
    calls = tables.responses(spark, tables_dir)
    return land_pending(spark, calls, known_landings(spark, tables_dir, seen, calls, repaired_root), seen)


def scheduled_rounds(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Every live collection round recorded so far, on one store; returns each item's outcome.

    An item's calls come up in the order they were made until one lands it: failures are tried
    again, and nothing lands twice.
    """
    root = store_root or workspace(spark, "rounds")
    seen = landing.snapshot(spark, root)
    live = tables.responses(spark, tables_dir).filter(F.col("start_ts").isNull())
    known = known_landings(spark, tables_dir, seen, live)
    batch = uuid.uuid4().hex[:12]
    tried = landing.stage(
        I.classify(I.distinct_calls(I.skip_landed(live, known))).drop("body"),
        f"{root}/{landing.STAGING_DIR}/{batch}",
    )
    items = live.select("run_date", F.lower("city").alias("city"), "label").distinct()
    skipped = I.mark_landed(items, known).filter("landed").select(
        *I.KEY, F.lit("skipped").alias("status"), F.lit(0).cast("long").alias("n_calls"),
        F.lit(None).cast("long").alias("call_id"), F.lit(0).cast("long").alias("n_rows"),
    )
    # Stored before landing: afterwards the store would count these items as landed.
    outcome = landing.stage(
        I.first_landings(tried).unionByName(skipped), f"{root}/rounds/{batch}"
    )
    made = tried.join(outcome.filter(F.col("status") == "ok").select("call_id"), "call_id", "left_semi")
    _land_resolved(made, seen, datetime.now(timezone.utc))
    return outcome


def _land_resolved(resolved: DataFrame, seen: landing.Snapshot, landed_at: datetime) -> None:
    rows = I.landed_entries(resolved).select(*LANDED_ROWS.fieldNames())
    ok_items = resolved.filter(F.col("status") == "ok")
    landing.commit(resolved.sparkSession, seen, rows, I.manifest_entries(ok_items, rows, landed_at))


def overlapping_runs(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Two collection runs at the same time on one store; returns what became of each item.

    Both choose their calls before either lands any, as a scheduled run and one started by hand
    may. Each item takes its latest response. Per item (city in lower case): ``status``, and the
    manifest entries and raw rows that the store has gained.
    """
    root = store_root or workspace(spark, "overlap")
    seen = landing.snapshot(spark, root)
    calls = tables.responses(spark, tables_dir).withColumn("item", F.lower("city"))
    items = calls.select("run_date", F.col("item").alias("city"), "label").distinct()
    known = known_landings(spark, tables_dir, seen, items)
    answers = [
        landing.stage(
            I.latest_response(I.skip_landed(calls, known), None, ["run_date", "item", "label"]).drop("body"),
            f"{root}/{landing.STAGING_DIR}/{uuid.uuid4().hex[:12]}",
        )
        for _ in range(2)
    ]
    marked = landing.stage(I.mark_landed(items, known), f"{root}/items/{uuid.uuid4().hex[:12]}")
    for answer in answers:
        _land_resolved(answer, seen, datetime.now(timezone.utc))
    now = landing.snapshot(spark, root)
    key = ["run_date", F.lower("city").alias("city"), "label"]
    entries = landing.read_manifest(spark, now).groupBy(*key).agg(F.count(F.lit(1)).alias("n_entries"))
    rows = landing.read_landed_rows(spark, now).groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows"))
    gained = lambda c: F.when(F.col("landed"), 0).otherwise(F.coalesce(c, F.lit(0))).cast("long").alias(c)
    status = F.when(F.col("landed"), "skipped").when(F.col("n_entries") > 0, "ok").otherwise("error")
    return marked.join(entries, I.KEY, "left").join(rows, I.KEY, "left").select(
        *I.KEY, status.alias("status"), gained("n_entries"), gained("n_rows")
    )


def run_round(
    spark: SparkSession, items: DataFrame, manifest: DataFrame, calls: DataFrame,
    seen: landing.Snapshot, history: bool, landed_at: datetime | None = None, exact_range: bool = False,
) -> DataFrame:
    """Resolve work items against recorded calls, land ok ones, return every item's status."""
    skip = F.col("skip_existing") if "skip_existing" in items.columns else None
    resolved = I.resolve_items(items, manifest, calls, history=history, skip=skip,
                               exact_range=exact_range)
    staged = landing.stage(resolved, f"{seen.root}/{landing.STAGING_DIR}/{uuid.uuid4().hex[:12]}")
    _land_resolved(staged, seen, landed_at or datetime.now(timezone.utc))
    return staged


def collect_current(spark: SparkSession, tables_dir: str, as_of: datetime | None = None,
                    store_root: str | None = None) -> DataFrame:
    """One live round at ``as_of`` (default: the latest recorded round)."""
    calls = tables.responses(spark, tables_dir)
    when = as_of or latest_live_round(calls)
    items = I.poll_plan(tables.locations(spark, tables_dir), when)
    seen = landing.snapshot(spark, store_root or workspace(spark, "landing"))
    done = run_round(
        spark, items, known_landings(spark, tables_dir, seen, items), calls, seen, history=False
    )
    return done.select("city", "run_date", "label", "status", "n_rows")


def backfill_history(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Every requested history range, month by month; landed chunks skipped when asked."""
    items = I.backfill_plan(
        tables.backfill_ranges(spark, tables_dir), tables.locations(spark, tables_dir)
    )
    seen = landing.snapshot(spark, store_root or workspace(spark, "landing"))
    done = run_round(
        spark, items, known_landings(spark, tables_dir, seen, items), tables.responses(spark, tables_dir),
        seen, history=True,
    )
    return done.select("range_id", "city", "run_date", "label", "start_ts", "end_ts", "status", "n_rows")


def collect_live(
    spark: SparkSession, locations: DataFrame, manifest: DataFrame, as_of: datetime,
    settings: api.ApiSettings, store_root: str, transport: api.Transport | None = None,
) -> DataFrame:
    """One live round against the API: plan, skip landed items, call, stage, classify, land.

    Returns every registry city's status ('skipped', 'ok' or 'error') and entry count.
    """
    items = I.poll_plan(locations, as_of)
    seen = landing.snapshot(spark, store_root)
    manifest = manifest.unionByName(landing.read_manifest(spark, seen, landing.run_dates(items)))
    pending = I.skip_landed(items, manifest)
    calls = landing.stage(
        api.fetch(pending, settings, transport),
        f"{store_root}/{landing.STAGING_DIR}/calls-{uuid.uuid4().hex[:12]}",
    )
    done = run_round(spark, items, manifest, calls, seen, history=False)
    return done.select("city", "run_date", "label", "status", "n_rows", "error")


def backfill_live(
    spark: SparkSession, ranges: DataFrame, locations: DataFrame, manifest: DataFrame,
    settings: api.ApiSettings, store_root: str, transport: api.Transport | None = None,
) -> DataFrame:
    """History load against the API: month chunks per city, landed chunks skipped on request."""
    items = I.backfill_plan(ranges, locations)
    seen = landing.snapshot(spark, store_root)
    manifest = manifest.unionByName(landing.read_manifest(spark, seen, landing.run_dates(items)))
    marked = I.mark_landed(items, manifest)
    pending = marked.filter(~(F.col("landed") & F.col("skip_existing"))).drop("landed")
    calls = landing.stage(
        api.fetch(pending, settings, transport),
        f"{store_root}/{landing.STAGING_DIR}/calls-{uuid.uuid4().hex[:12]}",
    )
    done = run_round(spark, items, manifest, calls, seen, history=True, exact_range=True)
    return done.select("range_id", "city", "run_date", "label", "start_ts", "end_ts", "status",
                       "n_rows", "error")


def rebuild_clean(spark: SparkSession, tables_dir: str, store_root: str) -> DataFrame:
    """Write the clean table of the store from the tables' raw rows and those landed in it.

    Landed rows compete with stored ones under the same rules. Returns the written table.
    """
    landed = landing.read_landed_rows(spark, store_root)
    stored = clean_ops.typed_raw(tables.raw_readings(spark, tables_dir))
    everything = stored.unionByName(landed.drop("call_id")).withColumn("city", strip_ws("city"))
    clean = clean_ops.clean_from_typed(everything, tables.locations(spark, tables_dir))
    store.write_clean(clean, f"{store_root}/clean")
    return store.read_clean(spark, f"{store_root}/clean")


def full_refresh(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Land new responses, rebuild clean from all raw rows, rebuild and publish the star.

    Logs the star's coverage report; returns the clean table.
    """
    from airstar.plans.warehouse import build_star_tables, log_coverage

    root = store_root or workspace(spark, "refresh")
    land_responses(spark, tables_dir, root)
    written = rebuild_clean(spark, tables_dir, root)
    log_coverage(*build_star_tables(spark, written, f"{root}/star"))
    return written


def repair_gaps(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """Fill hours missing from clean with readings that recorded responses hold for them.

    The filled readings are landed in the store, so every later rebuild keeps them, and added to
    its clean table, whose other rows stay as they are. Returns every missing hour's outcome.
    """
    root = store_root or workspace(spark, "repair")
    clean = rebuild_clean(spark, tables_dir, root)
    outcome = landing.stage(
        C.fill_gaps(clean, tables.responses(spark, tables_dir)), f"{root}/repairs/{uuid.uuid4().hex[:12]}"
    )
    filled = outcome.filter(F.col("status") == "filled")
    landing.commit(spark, landing.snapshot(spark, root), filled.select(*LANDED_ROWS.fieldNames()))
    added = clean_ops.enrich(filled, tables.locations(spark, tables_dir)).select(*CLEAN_COLUMNS)
    store.write_clean(clean.unionByName(added), f"{root}/clean")
    return outcome.select("city", "hour_bucket", "status", "datetime", *MEASURES)


def backfill_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each requested history load has delivered, and the hours still missing."""
    from airstar.plans.warehouse import clean_rows

    return C.backfill_coverage(tables.backfill_ranges(spark, tables_dir), clean_rows(spark, tables_dir))


def live_history_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well history loads agree with live readings, to judge a backfill before use."""
    typed = clean_ops.typed_raw(tables.raw_readings(spark, tables_dir))
    return C.live_history_agreement(typed.withColumn("city", strip_ws("city")))


# Reference SQL (DuckDB), using DuckDB's JSON functions as an independent classifier.

_SECRET_SCRUB = r"regexp_replace(error, '(?i)([?&](?:key|appid|api_key|apikey|token)=)[^&\s]*', '\1[redacted]', 'g')"


def _classified(calls: str) -> str:
    """SQL classifying the rows of relation ``calls`` (distinct calls) as the jobs do."""
    return f"""
SELECT c.*, k.j, k.body_problem,
       CASE WHEN c.http_status = 200 AND c.body IS NOT NULL AND k.body_problem IS NULL
            THEN 'ok' ELSE 'error' END AS status,
       CASE WHEN c.http_status = 200 AND c.body IS NOT NULL AND k.body_problem IS NULL
            THEN CAST(coalesce(k.n_entries, 0) AS BIGINT) ELSE 0 END AS n_rows,
       CASE WHEN c.http_status = 200 AND c.body IS NOT NULL AND k.body_problem IS NULL THEN NULL
            WHEN c.http_status IS NULL
              THEN coalesce({_SECRET_SCRUB.replace('error', 'c.error', 1)}, 'no response (timed out)')
            WHEN c.http_status <> 200
              THEN coalesce({_SECRET_SCRUB.replace('error', 'c.error', 1)}, 'HTTP ' || c.http_status)
            WHEN c.body IS NULL THEN 'HTTP 200 with an empty body'
            ELSE 'unusable body: ' || k.body_problem END AS error_text
FROM {calls} c,
LATERAL (
  SELECT j,
         CASE WHEN j IS NULL THEN 'body is not valid JSON'
              WHEN json_type(j) <> 'OBJECT' THEN 'body is not a JSON object'
              WHEN coalesce(json_type(j, '$.list'), 'NULL') = 'NULL' THEN NULL
              WHEN json_type(j, '$.list') <> 'ARRAY' THEN 'list is not an array'
              WHEN NOT coalesce(list_bool_and(list_transform(
                       json_extract(j, '$.list[*]'),
                       lambda e: json_type(e) = 'OBJECT'
                            AND coalesce(json_type(e, '$.dt') IN ('UBIGINT', 'BIGINT'), false))), true)
                THEN 'an entry has no integer dt'
         END AS body_problem,
         CASE WHEN json_type(j, '$.list') = 'ARRAY' THEN json_array_length(j, '$.list') END AS n_entries
  FROM (SELECT CASE WHEN c.body IS NOT NULL AND json_valid(c.body) THEN CAST(c.body AS JSON) END AS j)
) k
"""


_DISTINCT_CALLS = "(SELECT DISTINCT ON (call_id) * FROM aq_responses)"

FETCH_OUTCOMES_SQL = f"""
SELECT call_id, city, run_date, label, start_ts IS NOT NULL AS is_history, status, n_rows,
       error_text AS error
FROM ({_classified(_DISTINCT_CALLS)})
"""


def _entry_columns(e: str) -> str:
    measures = ", ".join(
        f"CAST(json_extract({e}, '$.components.{c}') AS DOUBLE) AS {c}"
        for c in ["co", "no", "no2", "o3", "so2", "pm2_5", "pm10", "nh3"]
    )
    return (
        f"timezone('UTC', to_timestamp(CAST(json_extract({e}, '$.dt') AS BIGINT))) AS datetime, "
        f"CAST(json_extract({e}, '$.main.aqi') AS INTEGER) AS aqi, {measures}"
    )


FLATTEN_PAYLOAD_SQL = f"""
SELECT call_id, city, lat, lon, {_entry_columns('e')}
FROM ({_classified(_DISTINCT_CALLS)}) k, unnest(json_extract(k.j, '$.list[*]')) AS t(e)
WHERE k.status = 'ok'
"""

CALL_ERRORS_BY_CITY_SQL = f"""
SELECT city, count(*) AS n_calls, count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'ok' AND n_rows = 0) AS n_empty,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status <> 200) AS n_http_error,
       count(*) FILTER (WHERE http_status IS NULL) AS n_no_status,
       count(*) FILTER (WHERE http_status = 200 AND status = 'error') AS n_bad_body
FROM ({_classified(_DISTINCT_CALLS)})
GROUP BY city
"""

_LATEST_ROUND = r"""
(SELECT max(run_date + CAST(substr(label, 1, 2) AS INTEGER) * INTERVAL 1 HOUR) AS t
 FROM aq_responses WHERE start_ts IS NULL AND regexp_matches(label, '^\d{2}h$'))
"""

POLL_PLAN_SQL = f"""
SELECT l.city, l.lat, l.lon, CAST(a.t AS DATE) AS run_date, strftime(a.t, '%H') || 'h' AS label
FROM aq_locations l, {_LATEST_ROUND} a
"""

_CHUNKS = """
(SELECT range_id, city, skip_existing, strftime(month, '%Y-%m') AS label,
        greatest(month, s) AS chunk_start,
        least(month + INTERVAL 1 MONTH - INTERVAL 1 SECOND, e) AS chunk_end
 FROM (SELECT range_id, city, skip_existing, s, e,
              unnest(generate_series(date_trunc('month', s), date_trunc('month', e),
                                     INTERVAL 1 MONTH)) AS month
       FROM (SELECT DISTINCT ON (range_id) range_id, city, skip_existing,
                    timezone('UTC', range_start) AS s, timezone('UTC', range_end) AS e
             FROM aq_backfill_ranges WHERE range_start <= range_end)))
"""

MONTH_CHUNKS_SQL = f"SELECT range_id, label, chunk_start, chunk_end FROM {_CHUNKS}"

_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

_PLAN = f"""
(SELECT c.range_id, l.city, l.lat, l.lon, CAST(c.chunk_start AS DATE) AS run_date, c.label,
        CAST(floor(epoch(c.chunk_start)) AS BIGINT) AS start_ts,
        CAST(floor(epoch(c.chunk_end)) AS BIGINT) AS end_ts, c.skip_existing
 FROM {_CHUNKS} c
 JOIN aq_locations l ON l.city = regexp_replace(c.city, '^{_WS}+|{_WS}+$', '', 'g'))
"""

BACKFILL_PLAN_SQL = f"SELECT * FROM {_PLAN}"

SKIP_LANDED_SQL = """
SELECT DISTINCT r.run_date, r.city, r.label FROM aq_responses r
WHERE NOT EXISTS (SELECT 1 FROM aq_landed m WHERE m.run_date = r.run_date
                  AND lower(m.city) = lower(r.city) AND m.label = r.label)
"""

MANIFEST_GAPS_SQL = f"""
WITH raw AS (
  SELECT run_date, regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS city, label, count(*) AS raw_rows
  FROM aq_readings_raw GROUP BY 1, 2, 3),
man AS (SELECT run_date, city, label, CAST(sum(n_rows) AS BIGINT) AS manifest_rows
        FROM (SELECT DISTINCT * FROM aq_landed) GROUP BY 1, 2, 3)
SELECT coalesce(r.run_date, m.run_date) AS run_date, coalesce(r.city, m.city) AS city,
       coalesce(r.label, m.label) AS label, coalesce(r.raw_rows, 0) AS raw_rows, m.manifest_rows
FROM raw r FULL OUTER JOIN man m
  ON r.run_date = m.run_date AND r.city = m.city AND r.label = m.label
WHERE m.manifest_rows IS NULL OR m.manifest_rows <> coalesce(r.raw_rows, 0)
"""

_PENDING = """
(SELECT * FROM (SELECT DISTINCT ON (call_id) * FROM aq_responses) r
 WHERE NOT EXISTS (SELECT 1 FROM aq_landed m WHERE m.run_date = r.run_date
                   AND lower(m.city) = lower(r.city) AND m.label = r.label))
"""

LAND_RESPONSES_SQL = f"""
SELECT call_id, city, lat, lon, {_entry_columns('e')}, run_date, label,
       timezone('UTC', fetched_at) AS ingested_at
FROM ({_classified(_PENDING)}) k, unnest(json_extract(k.j, '$.list[*]')) AS t(e)
WHERE k.status = 'ok'
"""


def _resolved(items: str, history: bool, skip: str) -> str:
    kind = "start_ts IS NOT NULL" if history else "start_ts IS NULL"
    latest = (
        f"(SELECT * FROM (SELECT DISTINCT ON (call_id) * FROM aq_responses) WHERE {kind} "
        "QUALIFY row_number() OVER (PARTITION BY run_date, label, city "
        "ORDER BY fetched_at DESC, call_id DESC) = 1)"
    )
    return f"""
SELECT i.*,
       CASE WHEN {skip} AND EXISTS (SELECT 1 FROM aq_landed m WHERE m.run_date = i.run_date
                 AND lower(m.city) = lower(i.city) AND m.label = i.label) THEN 'skipped'
            WHEN k.call_id IS NULL THEN 'error' ELSE k.status END AS status,
       k.n_rows AS response_rows
FROM {items} i
LEFT JOIN ({_classified(latest)}) k
  ON k.run_date = i.run_date AND k.label = i.label AND k.city = i.city
"""


COLLECT_CURRENT_SQL = f"""
SELECT city, run_date, label, status,
       CAST(CASE WHEN status = 'ok' THEN response_rows ELSE 0 END AS BIGINT) AS n_rows
FROM ({_resolved(f"({POLL_PLAN_SQL})", history=False, skip="true")})
"""

BACKFILL_HISTORY_SQL = f"""
SELECT range_id, city, run_date, label, start_ts, end_ts, status,
       CAST(CASE WHEN status = 'ok' THEN response_rows ELSE 0 END AS BIGINT) AS n_rows
FROM ({_resolved(_PLAN, history=True, skip="i.skip_existing")})
"""

_MEASURE_LIST = "aqi, co, no, no2, o3, so2, pm2_5, pm10, nh3"


_LIVE_CALLS = "(SELECT DISTINCT ON (call_id) * FROM aq_responses WHERE start_ts IS NULL)"

SCHEDULED_ROUNDS_SQL = f"""
WITH tried AS (
  SELECT k.run_date, lower(k.city) AS city, k.label, k.call_id, k.status, k.n_rows,
         EXISTS (SELECT 1 FROM aq_landed m WHERE m.run_date = k.run_date
                 AND lower(m.city) = lower(k.city) AND m.label = k.label) AS landed,
         row_number() OVER (PARTITION BY k.run_date, lower(k.city), k.label
                            ORDER BY k.fetched_at, k.call_id) AS turn
  FROM ({_classified(_LIVE_CALLS)}) k),
items AS (
  SELECT run_date, city, label, bool_or(landed) AS landed, count(*) AS n,
         min(turn) FILTER (WHERE status = 'ok') AS ok_turn,
         arg_min(call_id, turn) FILTER (WHERE status = 'ok') AS ok_call,
         arg_min(n_rows, turn) FILTER (WHERE status = 'ok') AS ok_rows
  FROM tried GROUP BY ALL)
SELECT run_date, city, label,
       CASE WHEN landed THEN 'skipped' WHEN ok_turn IS NULL THEN 'error' ELSE 'ok' END AS status,
       CASE WHEN landed THEN 0 ELSE coalesce(ok_turn, n) END AS n_calls,
       CASE WHEN NOT landed THEN ok_call END AS call_id,
       CASE WHEN landed THEN 0 ELSE coalesce(ok_rows, 0) END AS n_rows
FROM items
"""


_ITEM_CALLS = """(SELECT * FROM (SELECT DISTINCT ON (call_id) * FROM aq_responses)
 QUALIFY row_number() OVER (PARTITION BY run_date, lower(city), label ORDER BY fetched_at DESC, call_id DESC) = 1)"""

OVERLAPPING_RUNS_SQL = f"""
SELECT run_date, city, label, CASE WHEN landed THEN 'skipped' ELSE status END AS status,
       CAST(NOT landed AND status = 'ok' AS BIGINT) AS n_entries,
       CAST(CASE WHEN landed THEN 0 ELSE n_rows END AS BIGINT) AS n_rows
FROM (SELECT k.run_date, lower(k.city) AS city, k.label, k.status, k.n_rows,
             EXISTS (SELECT 1 FROM aq_landed m WHERE m.run_date = k.run_date
                     AND lower(m.city) = lower(k.city) AND m.label = k.label) AS landed
      FROM ({_classified(_ITEM_CALLS)}) k)
"""


def _full_refresh_sql() -> str:
    from airstar.plans.warehouse import RAW_TYPED_SQL, clean_sql_over

    landed = (
        f"SELECT regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS city, datetime, "
        f"{_MEASURE_LIST}, ingested_at FROM ({LAND_RESPONSES_SQL})"
    )
    stored = f"SELECT city, datetime, {_MEASURE_LIST}, ingested_at FROM ({RAW_TYPED_SQL})"
    return clean_sql_over(f"{stored} UNION ALL {landed}")


FULL_REFRESH_SQL = _full_refresh_sql()


def _coverage_sql() -> tuple[str, str, str]:
    from airstar.plans.warehouse import CLEAN_ROWS_SQL, RAW_TYPED_SQL

    held = f"SELECT city, date_trunc('hour', datetime) AS h FROM ({CLEAN_ROWS_SQL}) WHERE datetime IS NOT NULL"
    coverage = f"""
WITH held AS ({held}),
asked AS (SELECT DISTINCT ON (range_id) range_id,
                 regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS city,
                 timezone('UTC', range_start) AS s, timezone('UTC', range_end) AS e
          FROM aq_backfill_ranges),
hours AS (SELECT range_id, city, s, h
          FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS h FROM asked)
          WHERE h >= s),
marked AS (SELECT r.range_id, r.h, k.h IS NOT NULL AS held
           FROM hours r LEFT JOIN held k ON k.city = r.city AND k.h = r.h)
SELECT a.range_id, any_value(a.city) AS city, count(m.h) AS n_requested,
       count(*) FILTER (WHERE m.held) AS n_held, count(*) FILTER (WHERE NOT m.held) AS n_missing,
       min(m.h) FILTER (WHERE NOT m.held) AS first_missing, max(m.h) FILTER (WHERE NOT m.held) AS last_missing
FROM asked a LEFT JOIN marked m ON m.range_id = a.range_id GROUP BY a.range_id
"""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["datetime", "ingested_at", *MEASURES])
    pollutants = ", ".join(MEASURES[1:])
    agreement = f"""
WITH standing AS (
  SELECT city, date_trunc('hour', datetime) AS h, label LIKE '%h' AS live, {pollutants}
  FROM ({RAW_TYPED_SQL}) WHERE datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY city, h, live ORDER BY {order}) = 1),
long AS (UNPIVOT standing ON {pollutants} INTO NAME pollutant VALUE v)
SELECT a.city, a.pollutant, count(*) AS n_hours, avg(a.v) AS live_mean, avg(b.v) AS history_mean,
       avg(abs(a.v - b.v)) AS abs_diff_mean
FROM long a JOIN long b ON b.city = a.city AND b.h = a.h AND b.pollutant = a.pollutant
WHERE a.live AND NOT b.live GROUP BY ALL
"""
    repair = f"""
WITH held AS ({held}),
gaps AS (SELECT g.city, g.h FROM (
           SELECT city, unnest(generate_series(min(h), max(h), INTERVAL 1 HOUR)) AS h FROM held GROUP BY city) g
         ANTI JOIN held k ON k.city = g.city AND k.h = g.h),
found AS (
  SELECT regexp_replace(city, '^{_WS}+|{_WS}+$', '', 'g') AS city, date_trunc('hour', datetime) AS h,
         * EXCLUDE (city)
  FROM (SELECT city, timezone('UTC', fetched_at) AS ingested_at, {_entry_columns('e')}
        FROM ({_classified(_DISTINCT_CALLS)}) k, unnest(json_extract(k.j, '$.list[*]')) AS t(e)
        WHERE k.status = 'ok')),
best AS (SELECT * FROM found QUALIFY row_number() OVER (PARTITION BY city, h ORDER BY {order}) = 1)
SELECT g.city, g.h AS hour_bucket, CASE WHEN b.h IS NULL THEN 'missing' ELSE 'filled' END AS status,
       b.datetime, {", ".join(f"b.{c}" for c in MEASURES)}
FROM gaps g LEFT JOIN best b ON b.city = g.city AND b.h = g.h
"""
    return coverage, agreement, repair


BACKFILL_COVERAGE_SQL, LIVE_HISTORY_AGREEMENT_SQL, REPAIR_GAPS_SQL = _coverage_sql()
