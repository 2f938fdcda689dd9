"""Parse raw app messages into the event detail table, field extracts and a quarantine table for malformed messages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemart.defaults import LOCAL_ZONE
from lakemart.functions.columns import (
    ColumnOrName,
    null_as_false,
    alias_columns,
    default_country,
    eval_once,
)
from lakemart.functions.json import is_json_object, variant_as_string
from lakemart.functions.times import partition_local_date
from lakemart.periods import DayRange
from lakemart.plans.app_logs.decoding import (
    COMMON_FIELDS,
    EVENT_FIELDS,
    WALLET_APP,
    parse_events,
    parse_uploads,
    with_envelope,
    with_payload,
)
from lakemart.sources.freshness import compute_daily_fingerprints
from lakemart.sources.partitions import in_hours, on_days
from lakemart.sources.raw import read_raw
from lakemart.sources.scratch import materialize_with_metrics
from lakemart.sources.tables import BY_COUNTRY_AND_DAY, BY_DAY, to_period_set
from lakemart.sources.warehouse import Warehouse

# Messages with these parse outcomes are quarantined.
PARSE_ERROR_OUTCOMES = ("bad_envelope", "bad_payload", "bad_event_value")

EVENT_DETAIL_TABLE = "dwd_client_event"

_SCREEN_SIZE_PATTERN = r"^([0-9]{1,5})x([0-9]{1,5})\z"


def build_event_detail(logs: DataFrame) -> DataFrame:
    """Return one row per event with all device fields, where ``dt`` is the upload's local ingestion date."""
    dated_logs = logs.withColumn("dt", partition_local_date())
    return parse_events(dated_logs).select(
        "log_time",
        "event_index",
        *EVENT_FIELDS,
        *COMMON_FIELDS,
        default_country(),
        "dt",
    )


def extract_fields(
    logs: DataFrame,
    fields: Mapping[str, ColumnOrName],
    where: Column | None = None,
    app: str = WALLET_APP,
) -> DataFrame:
    """Extract ``fields`` from an app's uploads, optionally filtered by ``where``.

    A field is a path into the payload, such as ``common.locale``, or an expression over ``common`` and ``events``.
    """
    uploads = parse_uploads(logs, app=app)
    uploads = uploads if where is None else uploads.filter(where)
    return uploads.select("log_time", "dt", "hour", *alias_columns(fields))


def device_fields() -> dict[str, ColumnOrName]:
    """Return expressions for an upload's normalized device fields and first event name."""
    return {
        "device_id": "common.device_id",
        "platform": F.lower(F.trim("common.platform")),
        "device_manufacturer": F.upper(F.trim("common.device_manufacturer")),
        "screen_width": F.regexp_extract(
            "common.device_screen", _SCREEN_SIZE_PATTERN, 1
        ).try_cast("int"),
        "screen_height": F.regexp_extract(
            "common.device_screen", _SCREEN_SIZE_PATTERN, 2
        ).try_cast("int"),
        "first_event": F.get("events", 0)["event_name"],
    }


def with_parse_outcome(logs: DataFrame, app: str = WALLET_APP) -> DataFrame:
    """Add an ``outcome`` column naming the outermost check that each message fails, or ``ok``."""
    decoded = with_payload(
        with_envelope(logs), app, "struct<events: array<struct<event_value: variant>>>"
    )
    outcome = (
        F.when(F.col("envelope").isNull(), "bad_envelope")
        .when(~null_as_false(F.col("envelope.type") == app), "other_type")
        .when(F.col("payload").isNull(), "bad_payload")
        .when(~null_as_false(F.array_size("payload.events") > 0), "no_events")
        .when(
            F.forall(
                "payload.events.event_value",
                lambda value: is_json_object(variant_as_string(value)),
            ),
            "ok",
        )
        .otherwise("bad_event_value")
    )
    return decoded.select(*logs.columns, eval_once(outcome).alias("outcome"))


def _read_client_logs(
    spark: SparkSession, source_dir: str, days: DayRange | None
) -> DataFrame:
    logs = read_raw(spark, source_dir, "client_logs")
    return logs.filter(in_hours(LOCAL_ZONE.hours_of(days))) if days else logs


def refresh_event_detail(
    warehouse: Warehouse, source_dir: str, days: DayRange | None
) -> DataFrame:
    """Return stored events for the given local days (or all), first reloading days that are stale or not marked done."""
    logs = _read_client_logs(warehouse.spark, source_dir, days)
    table = warehouse.table(EVENT_DETAIL_TABLE, BY_COUNTRY_AND_DAY)
    fingerprints = compute_daily_fingerprints(logs, partition_local_date())
    periods = to_period_set(days or fingerprints)
    if stale_periods := periods - table.done_periods(periods, fingerprints):
        detail = build_event_detail(
            logs.filter(partition_local_date().isin([dt for (dt,) in stale_periods]))
        )
        table.write(detail, stale_periods, clustered=True, stamps=fingerprints)
    return table.read_done(periods, schema=build_event_detail(logs).schema)


def client_event_detail(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the client event detail table for the given local days (all days by default)."""
    logs = _read_client_logs(spark, source_dir, days)
    table = Warehouse(spark, warehouse_dir).table(
        EVENT_DETAIL_TABLE, BY_COUNTRY_AND_DAY
    )
    return table.load(
        build_event_detail(logs),
        days,
        clustered=True,
        stamps=compute_daily_fingerprints(logs, partition_local_date()),
    )


def client_log_field_extract(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    app_version: str = "5.4.0.61",
    app: str = WALLET_APP,
) -> DataFrame:
    """Return the uploads of one app version with their normalized device fields."""
    logs = read_raw(spark, source_dir, "client_logs").filter(on_days(days))
    return extract_fields(
        logs, device_fields(), F.col("common.app_version") == app_version, app
    )


def client_log_validation(
    spark: SparkSession,
    source_dir: str,
    days: DayRange | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count messages by raw ``dt`` partition and parse outcome, and quarantine malformed messages unchanged."""
    is_malformed = F.col("outcome").isin(*PARSE_ERROR_OUTCOMES)
    classified = with_parse_outcome(
        read_raw(spark, source_dir, "client_logs").filter(on_days(days))
    )
    # Materialize so the log is parsed once for both outputs, retaining the text of malformed messages only.
    classified, metrics = materialize_with_metrics(
        classified.withColumn("message", F.when(is_malformed, F.col("message"))),
        days=F.collect_set("dt"),
    )
    quarantine = Warehouse(spark, warehouse_dir).table(
        "ods_client_log_quarantine", BY_DAY
    )
    quarantine.write(
        classified.filter(is_malformed), days or [(dt,) for dt in metrics["days"]]
    )
    return classified.groupBy("dt", "outcome").agg(F.count("*").alias("message_cnt"))
