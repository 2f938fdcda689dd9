"""Strict JSON parsing: the entire input must be a single well-formed value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakemart.functions.columns import ColumnOrName, as_column, let, eval_once

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _from_json_strict(
    text: ColumnOrName, schema: str, exact_types: bool = False
) -> Column:
    """Parse JSON and reject trailing content, which ``from_json`` silently ignores.

    The text is wrapped in an envelope object whose final sentinel field is only reached if there is no trailing
    content. The sentinel is a checksum of the text, so the input cannot spoof it. Extra envelope fields are rejected.
    """
    envelope_schema, options = f"value {schema}, seal bigint", _STRICT_JSON_OPTIONS
    if exact_types:
        envelope_schema, options = f"{envelope_schema}, mistyped string", {
            **options,
            "columnNameOfCorruptRecord": "mistyped",
        }

    def parse(content: Column) -> Column:
        checksum = F.xxhash64(content)
        envelope = F.concat(
            F.lit('{"value":'),
            content,
            F.lit(',"seal":'),
            checksum.cast("string"),
            F.lit("}"),
        )

        def unwrap_if_valid(parsed: Column) -> Column:
            is_valid = (parsed["seal"] == checksum) & (
                F.size(F.json_object_keys(envelope)) == 2
            )
            return F.when(
                is_valid & parsed["mistyped"].isNull() if exact_types else is_valid,
                parsed["value"],
            )

        return let(F.from_json(envelope, envelope_schema, options), unwrap_if_valid)

    return let(as_column(text), parse)


def decode_json(text: ColumnOrName, schema: str, exact_types: bool = False) -> Column:
    """Parse ``text``, returning null unless the entire string is a JSON value of the schema's top-level type.

    A type mismatch nulls the affected field, or the whole value if ``exact_types`` is set. The result is wrapped in
    ``eval_once``, so select it as a top-level column rather than nesting it in another expression.
    """
    return eval_once(_from_json_strict(text, schema, exact_types))


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is a single complete JSON object. Never returns null."""
    return _from_json_strict(text, "struct<>").isNotNull()


def variant_as_string(field: ColumnOrName) -> Column:
    """Return the value of a ``variant`` field if it is a JSON string, otherwise null.

    Parsing the field as ``string`` loses this distinction, because Spark returns objects and arrays as JSON text.
    """
    return F.when(
        F.schema_of_variant(field) == "STRING", as_column(field).cast("string")
    )


def strip_trailing_comma(json_array: ColumnOrName) -> Column:
    """Remove the trailing comma that some clients leave before a JSON array's closing bracket."""
    return F.regexp_replace(json_array, r",\s*\]\s*\z", "]")


def parse_digits(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint. Return null for anything else, including signs and whitespace."""
    text = as_column(text)
    return F.when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))
