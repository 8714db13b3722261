"""Calls to the air-pollution API, made from the executors.

Work items (one per location and poll hour, or per location and month chunk) are spread over a
bounded number of tasks, which caps concurrent calls; each task calls the API for its items one
at a time through a transport and returns one response row per call, in the layout of the call
log. Responses must be written once before anything else reads them (see ``sources.landing``):
a lazy plan would call the API again on every action or task retry.

The transport is injectable, so tests and replays can answer calls without a network.
"""

from __future__ import annotations

import re
import urllib.error
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstar import schemas

# A transport takes a URL and a timeout in seconds and returns (HTTP status, body text). It
# raises on timeouts and connection failures.
Transport = Callable[[str, float], tuple[int, str | None]]


@dataclass(frozen=True)
class ApiSettings:
    """Where and how to call the API."""

    base_url: str
    api_key: str
    key_param: str = "appid"
    timeout_seconds: float = 30.0
    history_path: str = "/history"
    max_concurrent_calls: int = 8


def urllib_transport(url: str, timeout: float) -> tuple[int, str | None]:
    """Plain HTTP GET; an HTTP error status is returned, not raised."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, None


def request_url(settings: ApiSettings, lat: float, lon: float,
                start_ts: int | None = None, end_ts: int | None = None) -> str:
    """The URL of a current-reading call, or of a history call when bounds are given."""
    params = {"lat": lat, "lon": lon}
    path = settings.base_url
    if start_ts is not None and end_ts is not None:
        params.update({"start": int(start_ts), "end": int(end_ts)})
        path = settings.base_url.rstrip("/") + settings.history_path
    params[settings.key_param] = settings.api_key
    return f"{path}?{urllib.parse.urlencode(params)}"


def mask_key(text: str, settings: ApiSettings) -> str:
    """Replace the API key's value in ``text`` (the request URL travels in error messages)."""
    masked = re.sub(rf"([?&]{re.escape(settings.key_param)}=)[^&\s]*", r"\1[redacted]", text)
    return masked.replace(settings.api_key, "[redacted]") if settings.api_key else masked


def _call_id() -> int:
    return uuid.uuid4().int >> 65


def _fetch_batches(settings: ApiSettings, transport: Transport):
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for items in batches:
            out = []
            for item in items.itertuples(index=False):
                history = pd.notna(item.start_ts) and pd.notna(item.end_ts)
                url = request_url(settings, item.lat, item.lon,
                                  item.start_ts if history else None, item.end_ts if history else None)
                status, body, error = None, None, None
                try:
                    status, body = transport(url, settings.timeout_seconds)
                    if status != 200:
                        body, error = None, f"HTTP {status}: GET {url}"
                except Exception as exc:  # a failed call is recorded, never raised
                    error = f"no response ({type(exc).__name__}): GET {url}"
                out.append({
                    "call_id": _call_id(), "city": item.city, "lat": item.lat, "lon": item.lon,
                    "run_date": item.run_date, "label": item.label,
                    "start_ts": item.start_ts if history else None,
                    "end_ts": item.end_ts if history else None,
                    "fetched_at": datetime.now(timezone.utc), "http_status": status,
                    "error": mask_key(error, settings) if error else None, "body": body,
                })
            yield pd.DataFrame(out, columns=schemas.RESPONSES.fieldNames())
    return fetch


def fetch(items: DataFrame, settings: ApiSettings, transport: Transport | None = None) -> DataFrame:
    """One recorded response per work item (city, lat, lon, run_date, label, start_ts, end_ts).

    Live items have null bounds. The result is lazy: stage it before reading it twice.
    """
    cols = ["city", "lat", "lon", "run_date", "label", "start_ts", "end_ts"]
    if "start_ts" not in items.columns:
        items = items.withColumn("start_ts", F.lit(None).cast("long")).withColumn(
            "end_ts", F.lit(None).cast("long"))
    return (
        items.select(*cols)
        .repartition(settings.max_concurrent_calls)
        .mapInPandas(_fetch_batches(settings, transport or urllib_transport), schemas.RESPONSES)
    )
