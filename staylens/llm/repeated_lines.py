"""Lines that an earlier document holds already, as one compressed bitmap per document.

Every line's hash goes to a range of hashes, sorted by hash, document and
position.  A task streams its range and sees for each hash the first document
that holds it; the lines of later documents go.  A common line may fill several
ranges: only its first document in a range can be in doubt, and is settled by
the one row that every range leaves about its last hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType
from xxhash import xxh3_128_digest

from staylens.llm.work import column, slices, text_bytes, written

#: Code points that a line has at least; shorter ones stay wherever they are.
LEAST_CHARACTERS = 10
_TEXT_BYTES = 1 << 20

_LINE = "high long, low long, doc_id long, digest long, line int"
#: ``unsure`` rows and ``last`` rows keep the hash of their line; other rows are lines that go.
_SEEN = "doc_id long, digest long, line int, high long, low long, unsure boolean, last boolean"
_KEY = ["high", "low"]


def line_key(line: bytes, least: int) -> bytes | None:
    """The text that lines are compared by, or None for a short line."""
    key = line.strip().lower()
    if len(key) < least or (len(key) < 4 * least and len(key.decode(errors="replace")) < least):
        return None
    return key


def _hashes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 10_000, _TEXT_BYTES):
        places, digests = [], []
        for row, text in enumerate(text_bytes(batch.column("text"))):
            for number, line in enumerate(text.split(b"\n")):
                key = line_key(line, least)
                if key is not None:
                    places.append((row, number))
                    digests.append(xxh3_128_digest(key))
        rows, numbers = np.array(places, dtype=np.int64).reshape(-1, 2).T
        hashes = np.frombuffer(b"".join(digests), dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(hashes[:, 0]), pa.array(hashes[:, 1]),
                batch.column("doc_id").take(pa.array(rows)), batch.column("digest").take(pa.array(rows)),
                pa.array(numbers.astype(np.int32)),
            ],
            names=["high", "low", "doc_id", "digest", "line"],
        )


def _first_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted range; see ``_SEEN`` for the rows that it gives."""
    opening = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low = (batch.column(c).to_numpy() for c in _KEY)
        ids = batch.column("doc_id").fill_null(0).to_numpy()
        none = batch.column("doc_id").is_null().to_numpy(zero_copy_only=False)
        begins = np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1]))
        first = np.flatnonzero(begins)[np.cumsum(begins) - 1]
        first_id, first_none = ids[first], none[first]
        if last is not None and (high[0], low[0]) == last[:2]:
            own = first == 0
            first_id[own], first_none[own] = last[2:]
        opening = opening or (high[0], low[0], first_id[0], first_none[0])
        last = (high[-1], low[-1], first_id[-1], first_none[-1])
        later = (ids != first_id) | (none != first_none)
        unsure = ~later & (high == opening[0]) & (low == opening[1])
        rows = np.flatnonzero(later | unsure)
        doubt = pa.array(unsure[rows])
        key = [pa.array(values[rows], mask=~unsure[rows]) for values in (high, low)]
        given = [batch.column(c).take(pa.array(rows)) for c in ("doc_id", "digest", "line")]
        yield pa.RecordBatch.from_arrays([*given, *key, doubt, pa.array(np.zeros(len(rows), bool))], names=_names(_SEEN))
    if last is not None:
        doc_id = None if last[3] else int(last[2])
        values = [doc_id, None, None, int(last[0]), int(last[1]), False, True]
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.bool_(), pa.bool_()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names=_names(_SEEN)
        )


def _names(schema: str) -> list[str]:
    return [field.split()[0] for field in schema.split(", ")]


def repeated_lines(rows: DataFrame, least: int = LEAST_CHARACTERS) -> DataFrame:
    """``doc_id``, ``digest`` and ``line`` of every line that a smaller doc_id holds too.

    ``rows`` has doc_id, text and digest, a number that equal texts share.
    """
    lines = written(rows.mapInArrow(partial(_hashes, least=least), _LINE), "lines")
    order = [*_KEY, F.col("doc_id").asc_nulls_last(), "digest", "line"]
    seen = written(
        lines.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_first_occurrences, _SEEN),
        "lines-seen",
    )
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id")
    edges = seen.where("last").groupBy(*_KEY).agg(F.min(place).alias("first"))
    settled = seen.where("unsure").join(edges, _KEY).where(F.col("first") < place)
    columns = ["doc_id", "digest", "line"]
    return seen.where("not unsure and not last").select(*columns).unionAll(settled.select(*columns))


@F.pandas_udf(BinaryType())
def _bitmap(lines: pd.Series) -> pd.Series:
    """Compressed bits in whole bytes, up to the last line that goes: 1 where a line stays."""

    def packed(numbers: np.ndarray) -> bytes:
        keep = np.ones(8 * (int(numbers.max()) // 8 + 1), bool)
        keep[numbers] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return lines.map(packed)


def lines_kept(keep: bytes | None, count: int) -> np.ndarray:
    """Whether each of a text's ``count`` lines stays, from its bitmap (null: all)."""
    kept = np.ones(count, bool)
    if keep is not None:
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:count]
        kept[: len(bits)] = bits
    return kept


@F.pandas_udf(StringType())
def kept_text(texts: pd.Series, keep: pd.Series) -> pd.Series:
    """Each text without the lines that its bitmap drops."""

    def left(text: str | None, bits: bytes | None) -> str | None:
        if text is None or bits is None:
            return text
        lines = text.split("\n")
        return "\n".join(np.array(lines, dtype=object)[lines_kept(bits, len(lines))])

    return pd.Series([left(t, b) for t, b in zip(texts, keep, strict=True)], dtype=object)


def keep_bitmaps(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = LEAST_CHARACTERS
) -> DataFrame:
    """One row per document: ``doc_id``, ``text``, ``n_lines``, ``n_dropped`` and ``keep``.

    A text is cut at line feeds; an empty or null one has one empty line.  Lines
    are equal when they match without ASCII white space at both ends and with
    A-Z in lower case.  A line of ``least`` or more code points that several
    documents hold stays in the one with the smallest doc_id, as often as it
    stands there, and goes from all others.  Rows that share a doc_id count as
    one document, and a null id comes after all others.  ``keep`` is a
    compressed bitmap for :func:`kept_text`, null where every line stays.  A
    very long text is handled line by line; an empty table gives an empty result.
    """
    text = column(docs, text_col).cast("string")
    rows = docs.select(
        column(docs, id_col).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("digest")
    )
    bitmaps = (
        repeated_lines(rows, least).groupBy("doc_id", "digest").agg(F.collect_set("line").alias("lines"))
        .select(
            F.col("doc_id").alias("in_doc"), F.col("digest").alias("in_text"),
            F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"),
        )
    )
    own = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("digest") == F.col("in_text"))
    breaks = F.length(F.coalesce("text", F.lit(""))) - F.length(F.replace(F.coalesce("text", F.lit("")), F.lit("\n")))
    return rows.join(bitmaps, own, "left").select(
        "doc_id", "text", (breaks + 1).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"), "keep",
    )
