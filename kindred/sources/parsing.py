"""Parsing and validation of pipe-delimited lines.

Every parser keeps all input rows and adds the typed fields and a rejection ``reason``. Valid lines
have a null reason. Invalid lines have null fields and a reason identifying the first failed check.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kindred.functions.numeric import all_finite
from kindred.sources.blocks import FeatureBlock

# Field formats: an ID is 1 to 18 ASCII digits, and a number is a plain decimal with an optional
# exponent. Quoting is not supported, and leading and trailing spaces are ignored.
SEPARATOR_PATTERN = r"\|"
ID_PATTERN = r" *+[0-9]{1,18}+ *+"
NUMBER_PATTERN = r" *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+"
MAX_ID = 10**18 - 1


def parse_rating_lines(lines: DataFrame, extra_fields: bool = True) -> DataFrame:
    """Add ``user_id, item_id, rating, reason`` to lines of the form ``user_id|item_id|rating``.

    Fields after the third are ignored if ``extra_fields`` is true; otherwise the line is rejected.
    """
    reason_by_column = {
        "user_id": "bad_user",
        "item_id": "bad_item",
        "rating": "bad_rating",
    }
    return _parse_triples(lines, reason_by_column, extra_fields)


def parse_similarity_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_1, user_2, sim, reason`` to lines of the form ``user_1|user_2|sim``."""
    reason_by_column = {
        "user_1": "bad_user_1",
        "user_2": "bad_user_2",
        "sim": "bad_sim",
    }
    return _parse_triples(lines, reason_by_column, extra_fields=True)


def parse_feature_lines(lines: DataFrame, blocks: Sequence[FeatureBlock]) -> DataFrame:
    """Add ``block_no, user_id, vals, reason`` to lines of the form ``user_id|f1|...|fn``.

    Lines whose block is not in ``blocks`` are filtered out.
    """
    block_names = [block.name for block in blocks]
    width = F.element_at(F.lit([block.width for block in blocks]), F.col("block_no"))
    fields = F.col("fields")
    format_error = (
        F.when(F.trim("raw_line") == "", "blank")
        .when(~_matches(fields[0], ID_PATTERN), "bad_user")
        .when(F.size(fields) != width + 1, "wrong_width")
        .when(
            ~_matches(
                F.col("raw_line"),
                f"{ID_PATTERN}(?:{SEPARATOR_PATTERN}{NUMBER_PATTERN})++",
            ),
            "bad_value",
        )
    )
    values = F.slice(fields, 2, F.size(fields)).try_cast("array<double>")
    return (
        lines.filter(F.col("block_name").isin(block_names))
        .withColumn(
            "block_no",
            F.array_position(F.lit(block_names), F.col("block_name")).cast("int"),
        )
        .withColumn("fields", F.split("raw_line", SEPARATOR_PATTERN))
        .withColumns({"fault": format_error, "vals": values})
        .withColumn(
            "reason",
            F.coalesce("fault", F.when(~all_finite(F.col("vals")), "bad_value")),
        )
        .select(
            *lines.columns,
            "block_no",
            _null_if_rejected(fields[0].try_cast("long")).alias("user_id"),
            _null_if_rejected(F.col("vals")).alias("vals"),
            "reason",
        )
    )


def _parse_triples(
    lines: DataFrame, reason_by_column: dict[str, str], extra_fields: bool
) -> DataFrame:
    """Parse ``id|id|number``. ``reason_by_column`` maps output columns to rejection reasons."""
    first, second, third = (F.get("fields", index) for index in range(3))
    first_reason, second_reason, third_reason = reason_by_column.values()
    reason = (
        F.when(F.trim("raw_line") == "", "blank")
        .when(F.size("fields") < 3, "few_fields")
        .when(~_matches(first, ID_PATTERN), first_reason)
        .when(~_matches(second, ID_PATTERN), second_reason)
        .when(
            ~_matches(third, NUMBER_PATTERN) | (F.abs("number") == math.inf),
            third_reason,
        )
    )
    if not extra_fields:
        reason = reason.when(F.size("fields") > 3, "extra_fields")
    values = [first.try_cast("long"), second.try_cast("long"), F.col("number")]
    return (
        lines.withColumn("fields", F.split("raw_line", SEPARATOR_PATTERN, 4))
        .withColumn("number", third.try_cast("double"))
        .withColumn("reason", reason)
        .select(
            *lines.columns,
            *[
                _null_if_rejected(value).alias(name)
                for name, value in zip(reason_by_column, values, strict=True)
            ],
            "reason",
        )
    )


def _matches(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _null_if_rejected(value: Column) -> Column:
    return F.when(F.col("reason").isNull(), value)
