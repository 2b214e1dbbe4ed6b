"""Language of web pages from their text, declared language, address and host.

A naive Bayes model over byte trigrams gives each page's text likelihoods.
Those alone, summed by host, domain, address suffix and declared language, show
how far each of these can be trusted; Bayes' rule then joins all of them.  What
a page's own text says counts once: it is left out of the sums for that page.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.work import column, slices, text_bytes, written

#: Hashed trigrams of the text model.
TRIGRAMS = 1 << 15
#: Trigrams that count as independent evidence at most; those of a long text repeat each other.
EVIDENCE = 60
#: How many pages' worth of belief a host takes from its domain, a domain from all pages, and a
#: declared language or suffix from how common it is.
PRIOR_PAGES = 5.0
#: Bytes of a text whose trigrams are counted at once.
_BLOCK = 1 << 20

_HIDDEN = re.compile(rb"<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", re.S | re.I)
_DECLARED = re.compile(rb"<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", re.I)


def trigram_ids(text: bytes) -> np.ndarray:
    """Hashed byte trigrams of a text with A-Z in lower case."""
    data = np.frombuffer(text.lower(), dtype=np.uint8).astype(np.uint32)
    joined = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return (joined * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAMS.bit_length() + 1)


def trigram_counts(text: bytes) -> np.ndarray:
    """How often each hashed trigram occurs in a text of any length."""
    counts = np.zeros(TRIGRAMS, np.int64)
    for i in range(0, len(text), _BLOCK):
        counts += np.bincount(trigram_ids(text[i : i + _BLOCK + 2]), minlength=TRIGRAMS)
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of a task's texts by language."""
    found: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text", 10_000, 1 << 20):
        for lang, text in zip(batch.column("lang").to_pylist(), text_bytes(batch.column("text")), strict=True):
            found[lang] = found.get(lang, 0) + trigram_counts(text)
    for lang, counts in found.items():
        ids = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(ids), pa.string()), pa.array(ids), pa.array(counts[ids])], names=["lang", "trigram", "n"]
        )


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages and log probabilities of each trigram, from all labelled texts in one pass.

    Rows without a text or a label are left out.  Without any labelled text the
    one language is ``und`` (undetermined).  The model has ``TRIGRAMS`` numbers
    for each language, however many texts there are.
    """
    rows = docs.select(column(docs, text_col).cast("string").alias("text"), column(docs, lang_col).cast("string").alias("lang"))
    counts = rows.where("text != '' and lang != ''").mapInArrow(_count, "lang string, trigram long, n long")
    by_lang = counts.groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(by_lang["lang"].unique()) or ["und"]
    table = np.ones((len(languages), TRIGRAMS))
    table[np.searchsorted(languages, by_lang["lang"]), by_lang["trigram"].astype(int)] += by_lang["n"]
    return languages, np.log(table / table.sum(axis=1, keepdims=True))


def _read(batches: Iterator[pa.RecordBatch], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Declared language and text log likelihoods of each page."""
    for batch in slices(batches, "html", 2000, 1 << 20):
        declared, scores = [], []
        for html in text_bytes(batch.column("html")):
            found = _DECLARED.search(html)
            declared.append(found[1].lower().decode() if found else None)
            counts = trigram_counts(_HIDDEN.sub(b" ", html))
            total = table @ counts * min(1, EVIDENCE / max(counts.sum(), 1))
            scores.append(total - np.logaddexp.reduce(total))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("host"), pa.array(declared, pa.string()), pa.array(scores, pa.list_(pa.float64()))],
            names=["page_id", "host", "declared", "text"],
        )


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def _softmax(scores: list[Column]) -> Column:
    top = F.array_max(F.array(*scores))
    weights = F.array(*(F.exp(s - top) for s in scores))
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return F.transform(weights, lambda w: w / total)


def _total(counts: list[Column]) -> Column:
    return reduce(Column.__add__, counts)


def value_shares(pages: list[Column], of_language: list[Column], values: int) -> list[Column]:
    """P(value | language) of a declared language or suffix with ``pages`` by language.

    ``of_language`` are all pages by language.  The shares of all ``values`` sum to one.
    """
    common = (_total(pages) + 1) / (_total(of_language) + values)
    return [(n + PRIOR_PAGES * common) / (every + PRIOR_PAGES) for n, every in zip(pages, of_language, strict=True)]


def language_shares(pages: list[Column], prior: list[Column]) -> list[Column]:
    """P(language) among ``pages`` by language, drawn towards ``prior``; they sum to one."""
    return [(n + PRIOR_PAGES * p) / (_total(pages) + PRIOR_PAGES) for n, p in zip(pages, prior, strict=True)]


def identified(
    pages: DataFrame,
    model: tuple[list[str], np.ndarray],
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """``page_id``, ``lang``, ``probability``, ``declared`` and ``host`` of every page.

    A page without text, declared language or address is judged by what it
    has, at last by how common each language is.  Rows that repeat an id are
    judged one by one.  Pages of any length are read whole; an empty table
    gives an empty result.
    """
    languages, table = model
    each = range(len(languages))
    rows = pages.select(
        column(pages, id_col).cast("long").alias("page_id"),
        _host(column(pages, url_col).cast("string")).alias("host"),
        column(pages, html_col).cast("string").alias("html"),
    )
    read = written(rows.mapInArrow(partial(_read, table=table), "page_id long, host string, declared string, text array<double>"), "evidence")
    labels = F.split("host", "\\.")
    read = read.select(
        "*",
        F.coalesce("declared", F.lit("")).alias("markup"),
        F.substring_index("host", ".", -1).alias("suffix"),
        F.when(F.size(labels) > 2, F.substring_index("host", ".", -2)).otherwise(F.col("host")).alias("domain"),
    )
    sums = F.array(*(F.sum(F.exp(F.col("text")[i])) for i in each))
    found = read.agg(sums.alias("n"), F.count_distinct("markup").alias("markup"), F.count_distinct("suffix").alias("suffix")).first()
    hosts = read.groupBy("host", "domain").agg(sums.alias("host_n"))
    domains = hosts.groupBy("domain").agg(F.array(*(F.sum(F.col("host_n")[i]) for i in each)).alias("domain_n"))
    joined = read.join(hosts.join(domains, "domain").drop("domain"), "host")
    for name in ("markup", "suffix"):
        joined = joined.join(read.groupBy(name).agg(sums.alias(f"{name}_n")), name)

    def others(n: Callable[[int], Column]) -> list[Column]:
        """Pages by language without the row's own."""
        return [F.greatest(n(i) - F.exp(F.col("text")[i]), F.lit(0.0)) for i in each]

    every = others(lambda i: F.lit(found.n[i] or 0.0))
    by = lambda name: others(lambda i: F.col(f"{name}_n")[i])
    overall = [(n + 1) / (_total(every) + len(languages)) for n in every]
    evidence = zip(
        language_shares(by("host"), language_shares(by("domain"), overall)),
        value_shares(by("markup"), every, found.markup), value_shares(by("suffix"), every, found.suffix), strict=True,
    )
    scores = [F.col("text")[i] + F.log(host) + F.log(markup) + F.log(suffix) for i, (host, markup, suffix) in enumerate(evidence)]
    names = F.array(*map(F.lit, languages))
    return (
        joined.withColumn("scores", F.array(*scores))
        .withColumn("p", _softmax([F.col("scores")[i] for i in each]))
        .withColumn("probability", F.array_max("p"))
        .select("page_id", F.get(names, (F.array_position("p", F.col("probability")) - 1).cast("int")).alias("lang"), "probability", "declared", "host")
    )
