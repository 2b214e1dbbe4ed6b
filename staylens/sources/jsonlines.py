"""Raw JSON booking lines into the typed seven-field booking schema.

Lines arrive as text with fields in any order, numbers sometimes quoted,
extra free-text fields and some lines that are not JSON objects at all.
Each line is parsed once into a variant and every field is read by exact
name and checked for its JSON type on its own (see
:mod:`staylens.functions.jsonfields`).  Lines that are not JSON objects are
returned separately so a job can quarantine them with their origin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.jsonfields import parse_json_object, present, text_field, whole_number_field
from staylens.schemas import BOOKING_FIELDS

_SPARK_NAMES = {T.LongType(): "bigint", T.IntegerType(): "int"}


def _typed_fields(doc):
    cols = []
    for name, dtype in BOOKING_FIELDS:
        if isinstance(dtype, T.StringType):
            cols.append(text_field(doc, name).alias(name))
        else:
            cols.append(whole_number_field(doc, name, _SPARK_NAMES[dtype]).alias(name))
    return cols


def parse_booking_lines(lines: DataFrame, value_col: str = "value", carry=("line_id",)) -> DataFrame:
    """Typed bookings from lines that are JSON objects; ``carry`` columns pass through.

    Works on a batch table or a stream of lines alike.
    """
    doc = F.col("_doc")
    return (
        lines.select(*carry, present(parse_json_object(value_col), "_doc"))
        .select(*carry, *_typed_fields(doc))
    )


def unparsable_booking_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines that are not JSON objects, with ``line_id`` and ``source_file`` for quarantine."""
    return lines.where(parse_json_object(value_col).isNull()).select("line_id", "source_file", value_col)


def checked_booking_lines(lines: DataFrame) -> DataFrame:
    """Every line once, parsed once: ``line_id``, ``source_file``, the typed fields and ``is_object``.

    ``value`` keeps the text of lines that are not JSON objects.  Write the
    result, and take both the bookings and the quarantine from it.
    """
    parsed = F.inline(F.array(F.struct(parse_json_object("value").alias("_doc"))))  # not merged into its uses
    doc = F.col("_doc")
    return lines.select("line_id", "source_file", "value", parsed).select(
        "line_id", "source_file", doc.isNotNull().alias("is_object"), F.when(doc.isNull(), F.col("value")).alias("value"),
        *_typed_fields(doc),
    )
