"""Operators of the JSON feed: batches of readings and JSON station records.

A batch is keyed by a frame plus the station id; its value is a frame plus a
JSON array of ``{"timestamp": ISO time with offset, "value": number}``.  The
array is cut into elements by text rules (not parsed as a whole), so one
broken element never takes the rest of its batch with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverline.functions import jsonf
from riverline.functions.text import ASCII_WHITESPACE, drop_chars
from riverline.functions.times import parse_iso_drop_offset

STATION_FIELDS = {
    "name": "string",
    "uuid": "string",
    "number": "string",
    "agency": "string",
    "km": "double",
    "lon": "double",
    "lat": "double",
    "water": "string",
}

# Cut between two elements: a ',' with '}' before it and '{' after it.
ELEMENT_CUT = r"(?<=\}),(?=\{)"


def batch_ok(key: Column, value: Column, frame_chars: int = 6) -> Column:
    """A batch can be split: key and value present, key longer than its frame."""
    return key.isNotNull() & value.isNotNull() & (F.length(key) >= frame_chars + 1)


def array_text(value: Column) -> Column:
    """Text after the first '[' (all of it when there is none), without ASCII
    whitespace (also inside strings) and without any '['."""
    at = F.instr(value, "[")
    after = F.when(at > 0, F.substring(value, at + 1, 2147483647)).otherwise(value)
    return F.regexp_replace(F.regexp_replace(after, ASCII_WHITESPACE, ""), r"\[", "")


def explode_json_batches(records: DataFrame, frame_chars: int = 6) -> DataFrame:
    """Decoded batch records to one row per element:
    ``partition, offset, pos, station_id, element, ingest_ts``.
    Batches that cannot be split are left out (see ``batch_ok``)."""
    ok = records.filter(batch_ok(F.col("key"), F.col("value"), frame_chars))
    pieces = F.split(array_text(F.col("value")), ELEMENT_CUT)
    return ok.select(
        "partition",
        "offset",
        drop_chars(F.col("key"), frame_chars).alias("station_id"),
        F.posexplode(pieces).alias("pos", "piece"),
        "ingest_ts",
    ).select(
        "partition",
        "offset",
        F.col("pos").cast("int").alias("pos"),
        "station_id",
        F.regexp_replace(F.col("piece"), r"\]\z", "").alias("element"),
        "ingest_ts",
    )


def parse_json_readings(elements: DataFrame) -> DataFrame:
    """Add ``json_ok``, ``record_time`` (local part of the ISO time; the UTC
    offset is dropped, not applied) and ``measurement`` to each element."""
    v = jsonf.parse(F.col("element"))
    # Only an object has a field.  Each column is a projection of its own, so nothing is read twice.
    return (
        elements.withColumn("__v", v)
        .withColumn("__time", jsonf.string_field(F.col("__v"), "$.timestamp"))
        .withColumn("json_ok", F.col("__time").isNotNull())
        .withColumn("record_time", parse_iso_drop_offset(F.col("__time")))
        .withColumn("measurement", jsonf.number_or_numeric_string(F.col("__v"), "$.value"))
        .drop("__v", "__time")
    )


def station_record_fields(v: Column) -> list[Column]:
    """Typed fields of a parsed (VARIANT) JSON station record; missing, null or
    wrongly typed is null."""
    out = []
    for name, kind in STATION_FIELDS.items():
        path = f"$.{name}"
        c = jsonf.string_field(v, path) if kind == "string" else jsonf.number_field(v, path)
        out.append(c.alias(name))
    return out


def rekey_by_name(points: DataFrame) -> DataFrame:
    """Key each point by its upper-cased station name (full Unicode rules);
    points without a name are left out."""
    return points.filter(F.col("name").isNotNull()).withColumn("key", F.upper("name"))
