"""Collection as table operators: plan work, skip landed items, classify and flatten responses.

The collector's loops become joins. A live round is the registry stamped with one instant; a
history load is each request's registry city crossed with its month chunks (a per-row
``explode``, never a cross join); skipping is an anti join against the manifest; picking a
response is a top-1 per landing key. One bad response never stops the others: every call gets
its own status row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstar.functions import strip_ws, utc_date, utc_hour
from airstar.functions import payload
from airstar.schemas import MEASURES
from airstar.session import sized_broadcast

_SECONDS_PER_DAY = 86400
KEY = ["run_date", "city", "label"]


def distinct_calls(responses: DataFrame) -> DataFrame:
    """One row per call_id; a call recorded twice is recorded identically."""
    return responses.dropDuplicates(["call_id"])


def classify(calls: DataFrame) -> DataFrame:
    """Add ``status`` ('ok'/'error'), ``n_rows``, ``error``, ``is_history`` and ``_entries``.

    ``_entries`` holds the decoded list entries of ok calls, for flattening without a second
    parse. Stored error text has secret URL parameters scrubbed. A key repeated within an object
    is no fault: its last value counts.
    """
    calls.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Decode once and extract the list once; later columns refer to these instead of walking
    # a large body again.
    decoded = (
        calls.withColumn("_frame", payload.framed(F.col("body")))
        .withColumn("_v", payload.decode(F.col("_frame"), F.col("body")))
        .withColumn("_list", payload.list_field(F.col("_v")))
        .withColumn("_ents", payload.list_entries(F.col("_list")))
    )
    problem = payload.body_problem(F.col("_v"), F.col("_list"), F.col("_ents"))
    checked = decoded.withColumn("_problem", problem)
    status_200 = F.col("http_status") == 200
    ok = F.coalesce(status_200, F.lit(False)) & F.col("body").isNotNull() & F.col("_problem").isNull()
    stored_error = payload.scrub_secrets(F.when(F.trim("error") != "", F.col("error")))
    error = (
        F.when(ok, F.lit(None).cast("string"))
        .when(F.col("http_status").isNull(),
              F.coalesce(stored_error, F.lit("no response (timed out)")))
        .when(~status_200,
              F.coalesce(stored_error, F.concat(F.lit("HTTP "), F.col("http_status").cast("string"))))
        .when(F.col("body").isNull(), F.lit("HTTP 200 with an empty body"))
        .otherwise(F.concat(F.lit("unusable body: "), F.col("_problem")))
    )
    ents = F.col("_ents")
    return checked.select(
        "*",
        F.when(ok, "ok").otherwise("error").alias("status"),
        # An absent list has no entries; size() of null is -1 under legacy (non-ANSI) settings.
        F.when(ok & ents.isNotNull(), F.size(ents)).otherwise(0).cast("long").alias("n_rows"),
        error.alias("error_text"),
        F.col("start_ts").isNotNull().alias("is_history"),
        F.when(ok, ents).alias("_entries"),
    ).drop("_frame", "_v", "_list", "_ents", "_problem")


def fetch_outcomes(calls: DataFrame) -> DataFrame:
    """Status, entry count and scrubbed error of every distinct call."""
    return classify(distinct_calls(calls)).select(
        "call_id", "city", "run_date", "label", "is_history", "status", "n_rows",
        F.col("error_text").alias("error"),
    )


def flatten(classified: DataFrame) -> DataFrame:
    """One typed reading per list entry of each ok call, located by the call's request."""
    exploded = classified.filter(F.col("status") == "ok").select(
        "call_id", "city", "lat", "lon", "run_date", "label", "fetched_at",
        F.explode("_entries").alias("_e"),
    )
    return exploded.select(
        "call_id", "city", "lat", "lon", *payload.entry_fields(F.col("_e")),
        "run_date", "label", F.col("fetched_at").alias("ingested_at"),
    )


def flatten_payload(calls: DataFrame) -> DataFrame:
    """Readings of every distinct ok call, without the landing key."""
    return flatten(classify(distinct_calls(calls))).select(
        "call_id", "city", "lat", "lon", "datetime", *MEASURES
    )


def skip_landed(items: DataFrame, manifest: DataFrame) -> DataFrame:
    """Work items whose landing key is not in the manifest (empty landings count)."""
    landed = manifest.select(
        F.col("run_date").alias("_m_run_date"), F.lower("city").alias("_m_city"),
        F.col("label").alias("_m_label"),
    ).distinct()
    cond = (
        (F.col("run_date") == F.col("_m_run_date"))
        & (F.lower("city") == F.col("_m_city"))
        & (F.col("label") == F.col("_m_label"))
    )
    return items.join(landed, cond, "left_anti")


def mark_landed(items: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add ``landed``: whether the item's landing key is in the manifest."""
    landed = manifest.select(
        F.col("run_date").alias("_m_run_date"), F.lower("city").alias("_m_city"),
        F.col("label").alias("_m_label"), F.lit(True).alias("landed"),
    ).distinct()
    cond = (
        (F.col("run_date") == F.col("_m_run_date"))
        & (F.lower("city") == F.col("_m_city"))
        & (F.col("label") == F.col("_m_label"))
    )
    return (
        items.join(landed, cond, "left")
        .withColumn("landed", F.coalesce("landed", F.lit(False)))
        .drop("_m_run_date", "_m_city", "_m_label")
    )


def hour_label(ts: Column) -> Column:
    """UTC hour of an instant as two digits and 'h', such as '07h'."""
    return F.concat(F.lpad(utc_hour(ts).cast("string"), 2, "0"), F.lit("h"))


def poll_plan(locations: DataFrame, as_of: datetime) -> DataFrame:
    """Every registry city stamped with the run's UTC date and hour label."""
    instant = F.lit(as_of.astimezone(timezone.utc) if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc))
    return locations.select(
        "city", "lat", "lon", utc_date(instant).alias("run_date"), hour_label(instant).alias("label")
    )


def _midnight(d: Column) -> Column:
    """The UTC instant starting a date."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * _SECONDS_PER_DAY)


def month_chunks(ranges: DataFrame) -> DataFrame:
    """Calendar-month chunks of every distinct range, clipped to the inclusive range.

    A range ending exactly at a month's first instant gets a last zero-length chunk there; a
    reversed range or one with a null bound gives none.
    """
    valid = ranges.dropDuplicates(["range_id"]).filter(
        F.col("range_start").isNotNull() & F.col("range_end").isNotNull()
        & (F.col("range_start") <= F.col("range_end"))
    )
    first_month = F.trunc(utc_date("range_start"), "month")
    months = F.sequence(first_month, utc_date("range_end"), F.expr("INTERVAL 1 MONTH"))
    exploded = valid.select("*", F.explode(months).alias("_month"))
    month_start = _midnight(F.col("_month"))
    month_last_second = _midnight(F.add_months("_month", 1)) - F.expr("INTERVAL 1 SECOND")
    return exploded.select(
        "*",
        F.date_format("_month", "yyyy-MM").alias("label"),
        F.greatest(month_start, F.col("range_start")).alias("chunk_start"),
        F.least(month_last_second, F.col("range_end")).alias("chunk_end"),
    ).drop("_month")


def backfill_plan(ranges: DataFrame, locations: DataFrame) -> DataFrame:
    """History work items: request city (stripped, exact registry match) × its month chunks."""
    registry = sized_broadcast(
        locations.select(F.col("city").alias("_reg_city"), F.col("lat"), F.col("lon"))
    )
    chunks = month_chunks(ranges)
    located = chunks.join(registry, strip_ws("city") == F.col("_reg_city"), "inner")
    return located.select(
        "range_id",
        F.col("_reg_city").alias("city"),
        "lat",
        "lon",
        utc_date("chunk_start").alias("run_date"),
        "label",
        F.unix_seconds("chunk_start").alias("start_ts"),
        F.unix_seconds("chunk_end").alias("end_ts"),
        "skip_existing",
    )


def latest_response(calls: DataFrame, history: bool | None, key: list[str] = KEY) -> DataFrame:
    """Per ``key``, the latest recorded call of one kind, or of both for None, classified.

    The latest ``fetched_at`` wins, then the greatest ``call_id``.
    """
    kind = F.lit(True) if history is None else F.col("start_ts").isNotNull() == F.lit(history)
    w = Window.partitionBy(*key).orderBy(F.col("fetched_at").desc(), F.col("call_id").desc())
    latest = (
        distinct_calls(calls).filter(kind)
        .withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")
    )
    return classify(latest)


def resolve_items(items: DataFrame, manifest: DataFrame, calls: DataFrame, history: bool,
                  skip: Column | None = None, exact_range: bool = False) -> DataFrame:
    """Status of each work item: 'skipped' when landed (and skipping applies), else the status
    of its latest response, or 'error' when there is none. Keeps the response columns of
    items that are not skipped, for landing.

    A response belongs to an item with its landing key; with ``exact_range``, its time bounds
    must be the item's too. Only responses of items to be resolved are shuffled and decoded.
    """
    key = KEY + ["start_ts", "end_ts"] if exact_range else KEY
    marked = mark_landed(items, manifest)
    skipping = F.col("landed") if skip is None else (F.col("landed") & skip)
    wanted = sized_broadcast(marked.filter(~skipping).select(*key).distinct())
    responses = latest_response(calls.join(wanted, key, "left_semi"), history, key).select(
        *[F.col(c).alias(f"_r_{c}") for c in key],
        "call_id", F.col("lat").alias("_r_lat"), F.col("lon").alias("_r_lon"), "fetched_at",
        "status", "n_rows", "error_text", "_entries",
    )
    joined = marked.join(responses, [F.col(c) == F.col(f"_r_{c}") for c in key], "left")
    status = (
        F.when(skipping, F.lit("skipped"))
        .when(F.col("call_id").isNull(), F.lit("error"))
        .otherwise(F.col("status"))
    )
    n_rows = F.when(status == "ok", F.col("n_rows")).otherwise(F.lit(0)).cast("long")
    error = (
        F.when(status == "skipped", F.lit(None).cast("string"))
        .when(F.col("call_id").isNull(), F.lit("no response recorded"))
        .otherwise(F.col("error_text"))
    )
    return joined.select(
        *items.columns, status.alias("status"), n_rows.alias("n_rows"), error.alias("error"),
        F.when(status != "skipped", F.col("call_id")).alias("call_id"), "fetched_at", "_entries",
    )


def landed_entries(resolved: DataFrame) -> DataFrame:
    """Raw rows of the ok items of ``resolved``, in the landed-rows layout."""
    ok = resolved.filter(F.col("status") == "ok")
    exploded = ok.select(
        "call_id", "city", "lat", "lon", "run_date", "label", "fetched_at",
        F.explode("_entries").alias("_e"),
    )
    return exploded.select(
        "call_id", "city", "lat", "lon", *payload.entry_fields(F.col("_e")),
        "run_date", "label", F.col("fetched_at").alias("ingested_at"),
    )


def manifest_entries(ok_calls: DataFrame, rows: DataFrame, landed_at: datetime) -> DataFrame:
    """One manifest entry per ok call, empty ones included, with its event-time range."""
    ranges = rows.groupBy("call_id").agg(
        F.min("datetime").alias("min_datetime"), F.max("datetime").alias("max_datetime")
    )
    return ok_calls.select("call_id", "run_date", "city", "label", "n_rows").join(
        ranges, "call_id", "left"
    ).select(
        "run_date", "city", "label", "n_rows", "min_datetime", "max_datetime",
        F.lit(landed_at).cast("timestamp").alias("landed_at"),
    )


def first_landings(classified: DataFrame) -> DataFrame:
    """What becomes of each item when its calls come up in order until one lands it.

    ``classified`` holds distinct calls of items not landed before. Calls come up by
    ``fetched_at``, then ``call_id``; those after the first ok one are not made. Per item
    (city in lower case): ``status``, ``n_calls`` made, and the landing call with its entries.
    """
    turn = F.struct("fetched_at", "call_id", "n_rows")
    calls = classified.select(
        "run_date", F.lower("city").alias("city"), "label", turn.alias("turn"),
        (F.col("status") == "ok").alias("ok"),
    )
    landing = calls.filter("ok").groupBy(*KEY).agg(F.min("turn").alias("landing"))
    made = F.col("landing").isNull() | (F.col("turn") <= F.col("landing"))
    return calls.join(landing, KEY, "left").groupBy(*KEY).agg(
        F.count_if(made).alias("n_calls"), F.max("landing").alias("landing")
    ).select(
        *KEY, F.when(F.col("landing").isNull(), "error").otherwise("ok").alias("status"), "n_calls",
        F.col("landing.call_id").alias("call_id"),
        F.coalesce("landing.n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def call_errors_by_city(calls: DataFrame) -> DataFrame:
    """Per city as stored: how its distinct calls ended."""
    c = classify(distinct_calls(calls))
    ok = F.col("status") == "ok"
    return c.groupBy("city").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.count_if(ok).alias("n_ok"),
        F.count_if(ok & (F.col("n_rows") == 0)).alias("n_empty"),
        F.count_if(F.col("http_status").isNotNull() & (F.col("http_status") != 200)).alias("n_http_error"),
        F.count_if(F.col("http_status").isNull()).alias("n_no_status"),
        F.count_if((F.col("http_status") == 200) & ~ok).alias("n_bad_body"),
    )

