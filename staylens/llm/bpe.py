"""Byte-level BPE encoding and decoding in Arrow batches.

Texts are cut into units that the tokenizer's own split never crosses, and
each distinct unit is encoded once per worker: natural text repeats its words,
so most units come from a lookup table.
"""

from __future__ import annotations

import hashlib
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from staylens.llm.work import id_and_text, slices

#: Encoded units that a worker remembers (about 200 bytes each), and the length of the longest;
#: others are encoded each time.
REMEMBERED_UNITS, REMEMBERED_LENGTH = 1_000_000, 64

#: Bytes of text that a worker encodes before it hands on the ids.
_TEXT_BYTES = 1 << 20

#: Unicode white space, as the split pattern's \s means it.
_WS = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_UNITS = re.compile(f" ?[^{_WS}]+|[{_WS}]+(?![^{_WS}])|[{_WS}]+")


class UnitEncoder(dict):
    """Packed ids (unsigned 16 or 32 bits) by unit; a missing unit is encoded when asked for."""

    def __init__(self, path: str, plain_specials: bool) -> None:
        with open(path, encoding="utf-8") as file:
            self.tokenizer = Tokenizer.from_str(file.read())
        self.tokenizer.encode_special_tokens = plain_specials
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        normal = self.tokenizer.normalizer
        self.ignores_case = normal is not None and normal.normalize_str(ascii_uppercase) == ascii_lowercase
        self.added = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, unit: str | bytes) -> bytes:
        text = unit if isinstance(unit, str) else unit.decode("utf-8", "replace")
        small = self._lower_case(text)
        if small != text:
            packed = self[small if isinstance(unit, str) else small.encode()]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            packed = struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)
        if len(unit) <= REMEMBERED_LENGTH and len(self) < REMEMBERED_UNITS:
            self[unit] = packed
        return packed

    def _lower_case(self, text: str) -> str:
        """``text`` in lower case where that has the same ids, so that "The" and "THE" are looked up as "the".

        Beyond ASCII, letters may join with the marks after them in one case
        only; special tokens are matched as they are written.
        """
        if not self.ignores_case or not text.isascii():
            return text
        small = text.lower()
        return text if any(token in small for token in self.added) else small

    def ids(self, units: list) -> np.ndarray:
        """Ids of the units in a row."""
        return np.frombuffer(b"".join(map(self.__getitem__, units)), dtype=self.dtype)


@lru_cache(maxsize=4)
def unit_encoder(path: str, plain_specials: bool) -> UnitEncoder:
    """The worker's encoder for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return UnitEncoder(path, plain_specials)


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token by id."""
    tokenizer, byte = unit_encoder(path, True).tokenizer, byte_of_character()
    special = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    return [
        special[i].encode() if i in special
        else bytes(byte[c] for c in tokenizer.id_to_token(i) or "")
        for i in range(tokenizer.get_vocab_size())
    ]


def encode_text(text: str, path: str) -> np.ndarray:
    """Ids of a text; strings of special tokens are ordinary text."""
    return unit_encoder(path, True).ids(_UNITS.findall(text))


def decode_ids(ids: np.ndarray, path: str) -> bytes:
    """The bytes that the ids stand for.  A character may be split between tokens."""
    return b"".join(map(token_bytes(path).__getitem__, ids.tolist()))


@lru_cache(maxsize=4)
def _token_lengths(path: str) -> np.ndarray:
    return np.array([len(t) for t in token_bytes(path)], dtype=np.int64)


def character_offsets(ids: np.ndarray, path: str) -> np.ndarray:
    """For each id the first and the end character it touches, as an (n, 2) array.

    A token that holds part of a character touches all of it.
    """
    if not len(ids):
        return np.zeros((0, 2), np.int64)
    lengths = _token_lengths(path)[ids]
    ends = np.cumsum(lengths)
    character = np.cumsum((np.frombuffer(decode_ids(ids, path), dtype=np.uint8) & 0xC0) != 0x80) - 1
    return np.stack([character[ends - lengths], character[ends - 1] + 1], axis=1)


def _lists(values: list[np.ndarray], kind: np.dtype) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, kind), *values]).astype(kind)))


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 10_000, _TEXT_BYTES):
        ids = [encode_text(t or "", path) for t in batch.column("text").to_pylist()]
        spans = [character_offsets(i, path).ravel() for i in ids]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), _lists(ids, np.int32), _lists(spans, np.int64)],
            names=["doc_id", "ids", "offsets"],
        )


def encoded(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` (first and end character of each id in turn).

    ``path`` names a byte-level tokenizer file that every executor can read.
    Null and empty texts have no ids; an empty table gives an empty result.  A
    very long text is encoded whole, alone in its batch.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_encode, path=path), "doc_id long, ids array<int>, offsets array<long>"
    )


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    """Counts and digests of what :func:`_encode` makes of the texts."""
    decimal = [str(i) for i in range(len(token_bytes(path)))]
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    for batch in _encode(batches, path):
        ids = [i.values.to_numpy() for i in batch.column("ids")]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(map(len, ids), pa.int64()),
                pa.array([sha256(" ".join(map(decimal.__getitem__, i.tolist())).encode()) for i in ids], pa.string()),
                pa.array([sha256(decode_ids(i, path)) for i in ids], pa.string()),
                pa.array([sha256(o.values.to_numpy().astype("<i8")) for o in batch.column("offsets")], pa.string()),
            ],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "offsets_sha256"],
        )


def round_trips(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: its number of ids and digests of ids, decoded bytes and offsets.

    ``ids_sha256`` is over the decimal ids joined by one space.  A
    ``decoded_sha256`` other than the text's own shows a text that does not
    survive the round trip.  ``offsets_sha256`` is over the offsets of
    :func:`encoded` as little-endian 64-bit numbers.  Null, empty and very long
    texts and empty tables are treated as there.
    """
    return id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_digests, path=path),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, offsets_sha256 string",
    )
