"""Typed field extraction from JSON text, as Spark column expressions.

JSON text is parsed once into a ``VARIANT`` with ``try_parse_json``; fields
are then read by exact name.  Unlike ``from_json`` with a fixed schema, the
variant keeps the JSON type of each field, which is what the rules below
need: a whole-number field accepts a JSON integer or a string of decimal
digits and nothing else (not ``1.0``, not ``"two"``), and a text field
accepts only a JSON string.  Each field is read on its own, so one bad field
never nulls the others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Variant type names of JSON integers that fit in 64 bits.
INTEGRAL_VARIANT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Leading JSON whitespace, then an opening brace: the text is meant to be an object.
OBJECT_START_PATTERN = r"^[ \t\n\r]*\{"

SIGNED_DIGITS_PATTERN = r"^-?[0-9]+\z"
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json_object(text: Column | str) -> Column:
    """The text as a variant when it is one JSON object and nothing else, else null.

    The parser stops after the first value, so the text is parsed within an
    array and within an object: whatever follows the object breaks one of them.
    An object that repeats a field name is not accepted.
    """
    t = _col(text)
    alone = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}"))).isNotNull()
    within = F.try_parse_json(F.concat(F.lit("["), t, F.lit("]")))
    return F.when(t.rlike(OBJECT_START_PATTERN) & alone, F.try_variant_get(within, "$[0]", "variant"))


def present(value: Column, name: str) -> Column:
    """A generator of one row with ``value`` as column ``name``, or of none where it is null.

    Unlike a filter on the column, it is not pushed below the expression that
    makes the value, which would evaluate that expression again.
    """
    return F.inline(F.filter(F.array(F.struct(value.alias(name))), lambda row: row[name].isNotNull()))


def field(doc: Column, name: str) -> Column:
    """The named top-level field of a variant object, as a variant (null if absent)."""
    return F.try_variant_get(doc, f"$.{name}", "variant")


def field_type(doc: Column, name: str) -> Column:
    """Variant type name of a field (``STRING``, ``BIGINT``, ``VOID`` for JSON null...)."""
    return F.schema_of_variant(field(doc, name))


def text_field(doc: Column, name: str) -> Column:
    """A JSON string field's exact value; null for any other JSON type."""
    return F.when(field_type(doc, name) == "STRING", F.try_variant_get(doc, f"$.{name}", "string"))


def whole_number_field(doc: Column, name: str, spark_type: str = "bigint", signed: bool = True) -> Column:
    """A whole number given as a JSON integer or as a string of decimal digits.

    ``signed`` allows a leading minus sign in the string form.  Values out of
    the range of ``spark_type``, fractions, exponents and words give null.
    """
    kind = field_type(doc, name)
    as_text = F.try_variant_get(doc, f"$.{name}", "string")
    pattern = SIGNED_DIGITS_PATTERN if signed else DIGITS_PATTERN
    accepted = kind.isin(*INTEGRAL_VARIANT_TYPES) | ((kind == "STRING") & as_text.rlike(pattern))
    return F.when(accepted, F.try_variant_get(doc, f"$.{name}", spark_type))


# DuckDB expressions with the same meaning, for the SQL statements of results.


def json_object_sql(text: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({text}, '^[ \\t\\n\\r]*[{{]') AND json_valid({text}) "
        f"THEN CAST({text} AS JSON) END)"
    )


def text_field_sql(doc: str, name: str) -> str:
    return f"(CASE WHEN json_type({doc}, '$.\"{name}\"') = 'VARCHAR' THEN json_extract_string({doc}, '$.\"{name}\"') END)"


def whole_number_field_sql(doc: str, name: str, sql_type: str = "BIGINT", signed: bool = True) -> str:
    path = f"'$.\"{name}\"'"
    digits = "^-?[0-9]+$" if signed else "^[0-9]+$"
    return (
        f"(CASE WHEN json_type({doc}, {path}) IN ('BIGINT', 'UBIGINT') "
        f"OR (json_type({doc}, {path}) = 'VARCHAR' AND regexp_full_match(json_extract_string({doc}, {path}), '{digits[1:-1]}')) "
        f"THEN TRY_CAST(json_extract_string({doc}, {path}) AS {sql_type}) END)"
    )
