"""Stay classes, children flags and visit keys as Spark column expressions.

A booking's visit key has three parts: the hotel, the stay class (by number
of nights) and whether children travel.  Jobs group on the three typed
columns; the packed text form ``<hotel>_<stay>_<children>`` exists only in
count messages, and the decoders below read it back by character position.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stay classes in order: (code, label, most nights in the class).
# A stay of 0-2 nights is short, 3-7 standard, 8-14 standard extended, 15-28 long.
STAY_CLASSES = (
    ("0", "short stay", 2),
    ("1", "standard stay", 7),
    ("2", "standard extended stay", 14),
    ("3", "long stay", 28),
)
# Negative stays, stays over the last bound and stays without valid dates.
# There is no code "4".
INCORRECT_STAY_CODE = "5"
INCORRECT_STAY = "incorrect stay"

# Children group labels for children flags "0" and "1", and the label of
# anything that cannot be decoded.
NO_CHILDREN = "no children"
WITH_CHILDREN = "with children"
NO_VALUE = "-"

STAY_LABELS = {code: label for code, label, _ in STAY_CLASSES} | {
    INCORRECT_STAY_CODE: INCORRECT_STAY
}
STAY_CODES = tuple(STAY_LABELS)
CHILDREN_FLAGS = ("0", "1")

VISIT_KEY_COLUMNS = ("hotel_id", "stay_code", "children_flag")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stay_code(nights: Column | str, classes=STAY_CLASSES) -> Column:
    """Stay class code for a number of nights; null nights give the incorrect class."""
    n = _col(nights)
    expr = F.when(n.isNull() | (n < 0), F.lit(INCORRECT_STAY_CODE))
    for code, _, most in classes:
        expr = expr.when(n <= most, F.lit(code))
    return expr.otherwise(F.lit(INCORRECT_STAY_CODE))


def stay_label(code: Column | str) -> Column:
    """Label of a stay code, or ``-`` for anything else (null included)."""
    c = _col(code)
    expr = None
    for k, label in STAY_LABELS.items():
        expr = F.when(c == k, F.lit(label)) if expr is None else expr.when(c == k, F.lit(label))
    return expr.otherwise(F.lit(NO_VALUE))


def children_flag(children_count: Column | str) -> Column:
    """``"1"`` when children travel (count above zero), else ``"0"``; null counts as none."""
    return F.when(_col(children_count) > 0, F.lit("1")).otherwise(F.lit("0"))


def children_label(flag: Column | str) -> Column:
    """Label of a children flag, or ``-`` for anything else."""
    f = _col(flag)
    return (
        F.when(f == "0", F.lit(NO_CHILDREN))
        .when(f == "1", F.lit(WITH_CHILDREN))
        .otherwise(F.lit(NO_VALUE))
    )


def hotel_text(hotel_id: Column | str) -> Column:
    """Hotel id as decimal text, ``null`` spelled out when absent."""
    return F.coalesce(_col(hotel_id).cast("string"), F.lit("null"))


def encode_visit_key(
    hotel_id: Column | str, code: Column | str, flag: Column | str
) -> Column:
    """Packed visit key ``<hotel>_<stay code>_<children flag>``.

    A null hotel is written as the text ``null`` rather than skipped, so the
    key always keeps its two separators.
    """
    return F.concat(hotel_text(hotel_id), F.lit("_"), _col(code), F.lit("_"), _col(flag))


def decode_children(key: Column | str) -> Column:
    """Children label from a key's last character: ``0``, ``1`` or ``-``."""
    k = _col(key)
    return children_label(F.when(F.length(k) >= 1, F.substring(k, -1, 1)))


def decode_stay_type(key: Column | str) -> Column:
    """Stay label from a key's third character from the end; ``-`` if too short or unknown."""
    k = _col(key)
    return stay_label(F.when(F.length(k) >= 3, F.substring(k, -3, 1)))


def decode_hotel_id(key: Column | str) -> Column:
    """A key without its last four characters; ``-`` if null or shorter than four."""
    k = _col(key)
    n = F.length(k)
    return F.when(n >= 4, F.left(k, n - 4)).otherwise(F.lit(NO_VALUE))


# DuckDB expressions with the same meaning, used by the SQL statements of the
# jobs' results.  Each takes column names.


def stay_code_sql(nights: str) -> str:
    parts = [f"WHEN {nights} IS NULL OR {nights} < 0 THEN '{INCORRECT_STAY_CODE}'"]
    parts += [f"WHEN {nights} <= {most} THEN '{code}'" for code, _, most in STAY_CLASSES]
    return "(CASE " + " ".join(parts) + f" ELSE '{INCORRECT_STAY_CODE}' END)"


def stay_label_sql(code: str) -> str:
    parts = [f"WHEN {code} = '{k}' THEN '{label}'" for k, label in STAY_LABELS.items()]
    return "(CASE " + " ".join(parts) + f" ELSE '{NO_VALUE}' END)"


def children_flag_sql(count: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN '1' ELSE '0' END)"


def children_label_sql(flag: str) -> str:
    return (
        f"(CASE WHEN {flag} = '0' THEN '{NO_CHILDREN}' "
        f"WHEN {flag} = '1' THEN '{WITH_CHILDREN}' ELSE '{NO_VALUE}' END)"
    )


def hotel_text_sql(hotel_id: str) -> str:
    return f"coalesce(CAST({hotel_id} AS VARCHAR), 'null')"


def decode_children_sql(key: str) -> str:
    return children_label_sql(f"(CASE WHEN length({key}) >= 1 THEN right({key}, 1) END)")


def decode_stay_type_sql(key: str) -> str:
    return stay_label_sql(f"(CASE WHEN length({key}) >= 3 THEN substr({key}, length({key}) - 2, 1) END)")


def decode_hotel_id_sql(key: str) -> str:
    return f"(CASE WHEN length({key}) >= 4 THEN left({key}, length({key}) - 4) ELSE '{NO_VALUE}' END)"
