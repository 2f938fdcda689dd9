"""Chat template rendering with round-trip validation, using only Spark SQL functions.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``, parsed back and compared with the input. A mismatch
means the content conflicts with the template syntax, so stricter escaping is applied until they match. Ordinary
turns are left unchanged, and no text can inject a delimiter that ends its turn or starts another.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.functions.columns import let
from lakemart.llm.tables import or_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TURNS_PER_PART = 1000

# Tokenizers treat strings of this form, such as <|endoftext|>, as control tokens, so any match ends a turn's content.
_CONTROL_TOKEN_PATTERN = r"<\|\w+\|>"

# (raw, escaped) pairs. Line breaks only need escaping in roles.
_AMPERSAND, _CONTROL, _LINE_BREAK = ("&", "&amp;"), ("<|", "&lt;|"), ("\n", "&#10;")

# Escape levels, tried in order. The last level round-trips any content.
_ESCAPE_LEVELS = ((), (_CONTROL, _LINE_BREAK), (_AMPERSAND, _CONTROL, _LINE_BREAK))


def render_turns(turns: DataFrame) -> DataFrame:
    """Add a ``rendered`` column built from ``role`` and ``text``. Nulls are treated as empty strings."""
    role, text = or_empty("role"), or_empty("text")
    expected = F.array(F.struct(role.alias("role"), text.alias("text")))
    candidates = [_render(role, text, escapes) for escapes in _ESCAPE_LEVELS]
    validated = [
        F.when(parse_turns(rendered) == expected, rendered) for rendered in candidates
    ]
    return turns.withColumn(
        "rendered",
        F.coalesce(*validated, F.raise_error("a turn does not survive its rendering")),
    )


def turn_part_index(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return each row's ``part`` index in its conversation. Rows with a null ``turn`` form a separate, final part."""
    return F.call_function("div", F.col("turn"), F.lit(turns_per_part)).alias("part")


def format_conversations(
    turns: DataFrame, loss_role: str = "assistant", turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return one row per ``conv_id`` and ``part`` with its ``formatted`` text, ``n_turns`` and ``loss_spans``.

    Most conversations fit in part 0. Very long ones are split by turn number so that no task has to collect one in
    full. Loss spans cover the texts of ``loss_role``, each as a zero-based ``start`` and a ``length`` in UTF-8 bytes.

    Rows are ordered by ``turn``, nulls last, then by role and text. Duplicate rows are kept as repeated turns. Rows
    with a null ``conv_id`` are dropped, as are all other columns.
    """
    turns = turns.filter(F.col("conv_id").isNotNull()).withColumn(
        "part", turn_part_index(turns_per_part)
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        "turn", or_empty("role"), or_empty("text")
    )
    size = F.octet_length("rendered")
    header_size = F.octet_length(F.substring_index("rendered", "\n", 1)) + 1
    end = F.sum(size).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    turns_with_offsets = render_turns(turns).select(
        "conv_id",
        "part",
        "role",
        F.struct(end.alias("end"), "rendered").alias("placed"),
        F.struct(
            (end - size + header_size).alias("start"),
            (size - header_size - len(TURN_END)).alias("length"),
        ).alias("span"),
    )
    return turns_with_offsets.groupBy("conv_id", "part").agg(
        F.array_join(F.sort_array(F.collect_list("placed"))["rendered"], "").alias(
            "formatted"
        ),
        F.count("*").alias("n_turns"),
        F.sort_array(
            F.collect_list(F.when(F.col("role") == loss_role, F.col("span")))
        ).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into an array of structs with unescaped ``role`` and ``text`` fields."""

    def parse_turn(lines: Column) -> Column:
        return F.struct(
            _unescape(F.get(lines, 0)).alias("role"),
            _unescape(F.get(lines, 1)).alias("text"),
        )

    segments = F.filter(
        F.split(formatted, re.escape(TURN_START)), lambda _, index: index > 0
    )
    return F.transform(
        segments,
        lambda segment: let(
            F.split(F.split(segment, _CONTROL_TOKEN_PATTERN, 2)[0], "\n", 2), parse_turn
        ),
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array with the unescaped text of each loss span."""

    def slice_spans(data: Column) -> Column:
        return F.transform(
            loss_spans,
            lambda span: _unescape(
                F.substring(data, (span["start"] + 1).cast("int"), span["length"]).cast(
                    "string"
                )
            ),
        )

    return let(formatted.cast("binary"), slice_spans)


def _render(role: Column, text: Column, escapes: tuple[tuple[str, str], ...]) -> Column:
    text = _replace(text, (escape for escape in escapes if escape != _LINE_BREAK))
    return F.concat(
        F.lit(TURN_START), _replace(role, escapes), F.lit("\n"), text, F.lit(TURN_END)
    )


def _unescape(content: Column) -> Column:
    return _replace(
        content, ((escaped, raw) for raw, escaped in reversed(_ESCAPE_LEVELS[-1]))
    )


def _replace(content: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        content = F.replace(content, F.lit(old), F.lit(new))
    return content
