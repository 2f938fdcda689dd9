"""Wallet app event analytics: sessions, event property profiles and observed Wi-Fi access points.

Each job reads the full log, or only the raw ``dt`` partitions for ``days`` if given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.functions.columns import flag, null_as_false
from lakemart.functions.json import decode_json, variant_as_string, strip_trailing_comma
from lakemart.functions.times import MINUTE_MS
from lakemart.operators.cubes import distinct_cube
from lakemart.operators.sequences import sessionize
from lakemart.periods import DayRange
from lakemart.plans.app_logs.decoding import EVENT_FIELDS, parse_events, parse_uploads
from lakemart.sources.partitions import on_days
from lakemart.sources.raw import read_raw

SESSION_GAP_MS = 30 * MINUTE_MS
# Maps each session flag to the event that sets it.
MILESTONE_EVENTS = {
    "opened_checkout": "checkout_open",
    "finished_checkout": "checkout_done",
}

_WIFI_SCAN_SCHEMA = "array<struct<bssid: string, ssid: string>>"


def build_device_sessions(logs: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Deduplicate resent events and sessionize them per device, splitting on inactivity longer than ``gap_ms``."""
    events = parse_events(logs, ["device_id"]).filter(
        (F.col("device_id") != "") & F.col("event_time").isNotNull()
    )
    counts = {
        "event_cnt": F.lit(1),
        **{
            name: flag(F.col("event_name") == event)
            for name, event in MILESTONE_EVENTS.items()
        },
    }
    sessions = sessionize(
        events.select("device_id", *EVENT_FIELDS).distinct(),
        ["device_id"],
        "event_time",
        gap_ms,
        counts,
    )
    return sessions.withColumns(
        {name: flag(F.col(name) > 0) for name in MILESTONE_EVENTS}
    )


def profile_event_properties(logs: DataFrame) -> DataFrame:
    """Count events, blank values and distinct values for each event name and property.

    Messages are deduplicated by hash, so the shuffle carries only this app's event names and values, not raw messages.
    """
    uploads = parse_uploads(
        logs.select("message", F.unhex(F.sha2("message", 256)).alias("digest")), []
    )
    pruned = F.transform("events", lambda event: event.dropFields("event_time")).alias(
        "events"
    )
    events = (
        uploads.select("digest", pruned)
        .distinct()
        .select(F.inline("events"))
        .filter(F.col("event_name").isNotNull())
    )
    decoded = events.withColumn(
        "properties", decode_json("event_value", "map<string, string>")
    )
    properties = decoded.select(
        F.lower(F.trim("event_name")).alias("event_name"),
        F.explode("properties").alias("property", "value"),
    )
    has_value = null_as_false(F.col("value") != "")
    profile = distinct_cube(
        properties,
        [("event_name", "property")],
        "value",
        distinct={"distinct_values": has_value},
        sums={"event_cnt": F.lit(1), "blank_cnt": flag(~has_value)},
    )
    return profile.select(
        "event_name", "property", "event_cnt", "blank_cnt", "distinct_values"
    )


def aggregate_access_points(logs: DataFrame) -> DataFrame:
    """Count Wi-Fi scan observations and distinct devices for each access point."""
    scans = (
        parse_events(logs, ["device_id"])
        .filter(F.col("event_name") == "wifi_scan")
        .withColumn("scan", decode_json("event_value", "struct<list: variant>"))
        .withColumn(
            "seen",
            decode_json(
                strip_trailing_comma(variant_as_string("scan.list")), _WIFI_SCAN_SCHEMA
            ),
        )
        .filter(F.forall("seen", lambda access_point: access_point.isNotNull()))
    )
    observations = scans.select("device_id", F.inline("seen")).filter(
        F.col("bssid").isNotNull()
    )
    return observations.groupBy(F.upper("bssid").alias("bssid"), "ssid").agg(
        F.count("*").alias("sighting_cnt"),
        F.count_distinct("device_id").alias("device_cnt"),
    )


def client_sessions(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Sessionize app events per device across uploads, and flag sessions that open or complete checkout."""
    return build_device_sessions(
        read_raw(spark, source_dir, "client_logs").filter(on_days(days))
    )


def client_event_properties(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Profile the free-form properties of each app event type, deduplicating resent messages."""
    return profile_event_properties(
        read_raw(spark, source_dir, "client_logs").filter(on_days(days))
    )


def client_wifi_list_extract(
    spark: SparkSession, source_dir: str, days: DayRange | None = None
) -> DataFrame:
    """Count Wi-Fi access point observations, tolerating a trailing comma in the JSON scan list."""
    return aggregate_access_points(
        read_raw(spark, source_dir, "client_logs").filter(on_days(days))
    )
