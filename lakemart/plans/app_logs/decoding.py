"""Parsers for the three levels of nested JSON in an app message.

The *envelope* has a ``type`` and a ``msg`` string. That string encodes the *payload*, with the device context in
``common`` and a list of ``events``. Each event's ``event_value`` string encodes a flat object of properties. Any level
may be truncated. Each is parsed once, extracting only the fields that the caller requests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.functions.json import decode_json, parse_digits, variant_as_string

WALLET_APP = "wallet"

# Fields of the payload's ``common`` object.
COMMON_FIELDS = (
    "user_id",
    "user_number",
    "client_timestamp",
    "platform",
    "os_version",
    "app_name",
    "app_version",
    "locale",
    "device_id",
    "device_screen",
    "device_model",
    "device_manufacturer",
    "is_root",
    "channel",
    "subchannel",
    "gaid",
    "appsflyer_id",
    "city_code",
)
EVENT_FIELDS = ("event_name", "event_time", "event_value")


def _string_struct_ddl(fields: Sequence[str]) -> str:
    return f"struct<{', '.join(f'{field}: string' for field in fields)}>"


def with_envelope(logs: DataFrame) -> DataFrame:
    """Add the ``envelope`` struct, which is null if ``message`` is not a complete JSON object."""
    return logs.withColumn(
        "envelope", decode_json("message", "struct<type: string, msg: variant>")
    )


def with_payload(envelopes: DataFrame, app: str, schema: str) -> DataFrame:
    """Add the ``payload`` struct, null for other apps or if ``msg`` is not a string holding a complete JSON object."""
    payload_json = F.when(
        F.col("envelope.type") == app, variant_as_string("envelope.msg")
    )
    return envelopes.withColumn("payload", decode_json(payload_json, schema))


def parse_uploads(
    logs: DataFrame, common_fields: Sequence[str] = COMMON_FIELDS, app: str = WALLET_APP
) -> DataFrame:
    """Parse one app's valid messages, replacing ``message`` with ``common`` and ``events``."""
    schema = f"struct<common: {_string_struct_ddl(common_fields)}, events: array<{_string_struct_ddl(EVENT_FIELDS)}>>"
    decoded = with_payload(with_envelope(logs), app, schema).filter(
        F.col("payload").isNotNull()
    )
    return decoded.select(*logs.drop("message").columns, "payload.*")


def parse_events(
    logs: DataFrame, common_fields: Sequence[str] = COMMON_FIELDS, app: str = WALLET_APP
) -> DataFrame:
    """Explode uploads into one row per event, with its ``event_index``, timestamp in epoch ms and device context."""
    exploded = parse_uploads(logs, common_fields, app).select(
        "*", F.posexplode("events").alias("event_index", "event")
    )
    return exploded.select(
        *logs.drop("message").columns,
        "event_index",
        "event.event_name",
        parse_digits("event.event_time").alias("event_time"),
        "event.event_value",
        "common.*",
    )
