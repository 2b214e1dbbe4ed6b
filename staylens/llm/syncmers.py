"""Document fingerprints from closed syncmers, as plain column expressions.

A run of three words is an anchor when the smallest word hash in it is the
first or the last one.  That depends on the run alone, so the same passage has
the same anchors in every document, however the text around it changes.  A
fingerprint is all anchors of a text with their positions.  Two are compared by
neighbouring anchors that are equally far apart in both, wherever they begin.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words in a run.
RUN_WORDS = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _hash(*values: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*values), 32)


def word_hashes(text: Column) -> Column:
    """A hash of each word of a text; none for a null or empty one."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), "[ \\t-\\r]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _anchors(hashes: Column, make: Callable[[Column, Column], Column]) -> Column:
    """``make(position, hash)`` for each closed syncmer; a text of fewer words is one anchor."""
    run = lambda i: [F.get(hashes, i + j) for j in range(RUN_WORDS)]
    edge = lambda i: F.least(run(i)[0], run(i)[-1]) <= F.least(*run(i))
    starts = F.filter(F.sequence(F.lit(0), F.size(hashes) - RUN_WORDS), edge)
    return (
        F.when(F.size(hashes) >= RUN_WORDS, F.transform(starts, lambda i: make(i, _hash(*run(i)))))
        .when(F.size(hashes) > 0, F.array(make(F.lit(0), _hash(hashes))))
        .otherwise(F.slice(F.array(make(F.lit(0), F.lit(0).cast("long"))), 1, 0))
    )


def fingerprint(text: Column) -> Column:
    """All anchors of a text in order, as (position in words, hash); none for a text without words."""
    return _let(
        word_hashes(text),
        lambda h: _anchors(h, lambda i, value: F.struct(i.alias("position"), value.alias("hash"))),
    )


def as_text(print_: Column) -> Column:
    """A fingerprint as hexadecimal digits: eight for each anchor's position and eight for its hash."""
    digits = lambda value: F.lpad(F.lower(F.hex(value)), 8, "0")
    return F.array_join(F.transform(print_, lambda x: F.concat(digits(x["position"]), digits(x["hash"]))), "")


def _links(print_: Column) -> Column:
    """A hash of each anchor, the next one and the words between them; of the anchor if it is alone."""

    def link(anchors: Column, x: Column, i: Column) -> Column:
        after = F.get(anchors, i + 1)
        return F.xxhash64(x["hash"], after["position"] - x["position"], after["hash"])

    return _let(
        print_,
        lambda p: F.transform(F.slice(p, 1, F.greatest(F.size(p) - 1, F.lit(1))), lambda x, i: link(p, x, i)),
    )


def likeness(a: Column, b: Column) -> Column:
    """Share of neighbouring anchors that two fingerprints have in common (0 to 1).

    Two texts without words are alike.
    """
    share = lambda x, y: F.size(F.array_intersect(x, y)) / F.size(F.array_union(x, y))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(_let(_links(a), lambda x: _let(_links(b), lambda y: share(x, y))))
