"""Decoding and validation of API response bodies, inside the JVM.

A body is parsed once into a VARIANT (``try_parse_json``: invalid JSON gives null instead of
failing the job). A body is usable when it is a JSON object whose ``list``, if present and not
null, is an array of objects each carrying an integer ``dt``. Missing or null ``main``,
``components`` or pollutants read as null; extra keys are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airstar.schemas import CONCENTRATIONS

# Query parameters of a request URL whose values are secrets (matched case-insensitively).
SECRET_PARAMS = ["key", "appid", "api_key", "apikey", "token"]
_SECRET_VALUE = r"(?i)([?&](?:" + "|".join(SECRET_PARAMS) + r")=)[^&\s]*"


def framed(body: Column) -> Column:
    """The body parsed as the first item of an array that ends with the body's hash.

    The parser stops after one JSON value and ignores what follows. In the array, text after the
    body's own value breaks the syntax or moves the hash from its place.
    """
    mark = F.xxhash64(body).cast("string")
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), mark, F.lit("]")))


def decode(frame: Column, body: Column) -> Column:
    """The body as a VARIANT from its ``framed`` form; null for null or invalid JSON."""
    whole = F.try_variant_get(frame, "$[1]", "bigint") == F.xxhash64(body)
    return F.when(whole, F.try_variant_get(frame, "$[0]", "variant"))


def _is_object(v: Column) -> Column:
    # Reading a VARIANT as an empty struct succeeds exactly for objects, without copying members.
    return F.try_variant_get(v, "$", "struct<>").isNotNull()


def _list_field(v: Column) -> Column:
    return F.try_variant_get(v, "$.list", "variant")


def _entry_ok(e: Column) -> Column:
    dt_type = F.schema_of_variant(F.try_variant_get(e, "$.dt", "variant"))
    return F.coalesce(_is_object(e) & (dt_type == F.lit("BIGINT")), F.lit(False))


def list_field(v: Column) -> Column:
    """The ``list`` member as a VARIANT: null when absent, a VARIANT null when explicitly null."""
    return _list_field(v)


def list_entries(lst: Column) -> Column:
    """A decoded ``list`` member as ``array<variant>``; null when it is not an array."""
    return F.try_variant_get(lst, "$", "array<variant>")


def body_problem(v: Column, lst: Column | None = None, ents: Column | None = None) -> Column:
    """Why a decoded body is unusable, or null when it is usable.

    ``lst`` and ``ents`` may pass the already extracted ``list`` member and its entries, so a
    large body is walked once.
    """
    lst = _list_field(v) if lst is None else lst
    ents = list_entries(lst) if ents is None else ents
    list_given = lst.isNotNull() & ~F.is_variant_null(lst)
    return (
        F.when(v.isNull(), F.lit("body is not valid JSON"))
        .when(~_is_object(v), F.lit("body is not a JSON object"))
        .when(list_given & ents.isNull(), F.lit("list is not an array"))
        .when(list_given & ~F.forall(ents, _entry_ok), F.lit("an entry has no integer dt"))
    )


def scrub_secrets(text: Column) -> Column:
    """Replace the value of secret URL parameters (such as ``key=``) with a marker."""
    return F.regexp_replace(text, _SECRET_VALUE, "$1[redacted]")


def entry_fields(e: Column) -> list[Column]:
    """Typed reading fields of one list entry: datetime, aqi and the eight concentrations."""
    return [
        F.timestamp_seconds(F.try_variant_get(e, "$.dt", "bigint")).alias("datetime"),
        F.try_variant_get(e, "$.main.aqi", "int").alias("aqi"),
        *[F.try_variant_get(e, f"$.components.{c}", "double").alias(c) for c in CONCENTRATIONS],
    ]
