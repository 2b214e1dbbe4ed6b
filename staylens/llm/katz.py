"""Katz back-off language model over a corpus, trained and applied in word buckets.

Tokens are words with A-Z in lower case and one end token per text.  All
counts of a word, alone and after each context, lie in the bucket of its hash:
training merges per-block counts there and writes one model row per bucket,
scoring sends each block's tokens there and adds up log probabilities by
document.  A context is the word before, or the end token at the start of a
text, known by its whole hash.  Its total and back-off weight lie in the bucket
of that hash too, so no task and no table in memory holds all contexts.

p(w | c) = d(n) * n(c, w) / n(c) for pairs seen n(c, w) times, and
alpha(c) * p(w) otherwise; p(w) is discounted the same way and leaves the rest
to one unknown word.  alpha(c) makes each context's probabilities sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from staylens.llm.work import id_and_text, slices, text_bytes, written

#: Text that a task turns into counts or questions at once.
BLOCK_BYTES = 6 << 20
#: Counts up to this are discounted.
LARGEST_DISCOUNTED = 5

#: The end token: no word contains a space.
_END = xxh3_64_intdigest(b" ")
_NO_ID = np.iinfo(np.int64).min
_CODEC = pa.Codec("zstd", compression_level=1)
_COUNTS = "bucket int, words binary, sizes binary, contexts binary, uses binary, counts binary"
_MODEL = (
    "bucket int, tokens long, types long, words binary, sizes binary, totals binary, "
    "contexts binary, uses binary, counts binary, singles binary, pairs binary"
)
_SUMS = "bucket int, source int, contexts binary, kept binary, seen binary"
_WEIGHTS = "bucket int, source int, weights binary"
_REQUEST = (
    "bucket int, words binary, sizes binary, contexts binary, uses binary, places binary, "
    "block long, salt int, ids binary"
)


def token_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash for each word of a text and for the end token."""
    words = text.lower().split()
    hashes = np.empty(len(words) + 1, dtype=np.uint64)
    hashes[:-1] = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    hashes[-1] = _END
    return hashes


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: all first bytes, then all second ones and so on."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + _CODEC.compress(planes, asbytes=True)


def unpacked(data: bytes, kind: str) -> np.ndarray:
    """The numbers of :func:`packed`."""
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(_CODEC.decompress(data[8:], size, asbytes=True) if size else b"", np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _packed_hashes(ascending: np.ndarray) -> bytes:
    return packed(np.diff(ascending, prepend=np.uint64(0)))


def unpacked_hashes(data: bytes) -> np.ndarray:
    """Ascending hashes that were packed by their steps."""
    return np.cumsum(unpacked(data, "<u8"), dtype=np.uint64)


def _bucket_cuts(words: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket starts in ascending hashes; a bucket is a range of hashes."""
    edges = [(i << 64) // buckets for i in range(1, buckets)]
    return np.r_[0, np.searchsorted(words, np.array(edges, dtype=np.uint64)), len(words)]


def _runs(values: np.ndarray) -> np.ndarray:
    """Starts of runs of equal values."""
    return np.flatnonzero(np.r_[True, values[1:] != values[:-1]]) if len(values) else np.zeros(0, np.int64)


def _block_tokens(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of a block's tokens, and for each token its place and its context's place there."""
    types, own = np.unique(np.concatenate(texts), return_inverse=True)
    return types, own, np.r_[own[-1], own[:-1]]


def _sent(types: np.ndarray, own: np.ndarray, before: np.ndarray) -> tuple[bytes, bytes, bytes, bytes]:
    """Tokens in order of ``own``: distinct words, how often each comes, distinct contexts, each token's context."""
    starts = _runs(own)
    contexts, uses = np.unique(before, return_inverse=True)
    return (
        _packed_hashes(types[own[starts]]), packed(np.diff(np.r_[starts, len(own)]).astype("<u4")),
        _packed_hashes(types[contexts]), packed(uses.astype("<u4")),
    )


def _count(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Each block's (word, context) counts, one row per bucket."""
    for batch in slices(batches, "text", 65_536, BLOCK_BYTES):
        types, own, before = _block_tokens([token_hashes(t) for t in text_bytes(batch.column("text"))])
        pairs, counts = np.unique(own * len(types) + before, return_counts=True)
        own, before = np.divmod(pairs, len(types))
        cuts, rows = np.searchsorted(own, _bucket_cuts(types, buckets)), []
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                rows.append((i, *_sent(types, own[a:b], before[a:b]), packed(counts[a:b].astype("<u4"))))
        yield _record_batch(rows, ["bucket", "words", "sizes", "contexts", "uses", "counts"])


def _record_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    kinds = [pa.int32(), *[pa.binary()] * (len(names) - 1)]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, LARGEST_DISCOUNTED + 2), minlength=LARGEST_DISCOUNTED + 3)


def _merge(group: pd.DataFrame) -> pd.DataFrame:
    """One bucket of the model from all blocks' counts."""
    words, word = np.unique(np.concatenate([unpacked_hashes(w) for w in group["words"]]), return_inverse=True)
    held = [unpacked_hashes(c) for c in group["contexts"]]
    contexts, context = np.unique(np.concatenate(held), return_inverse=True)
    first = np.cumsum([0, *map(len, held[:-1])])
    uses = np.concatenate([unpacked(u, "<u4") + at for u, at in zip(group["uses"], first, strict=True)])
    keys = np.repeat(word, np.concatenate([unpacked(n, "<u4") for n in group["sizes"]])) * len(contexts) + context[uses]
    order = np.argsort(keys)
    keys, counts = keys[order], np.concatenate([unpacked(n, "<u4") for n in group["counts"]])[order].astype(np.int64)
    starts = _runs(keys)
    counts, (word, uses) = np.add.reduceat(counts, starts), np.divmod(keys[starts], len(contexts))
    starts = _runs(word)
    totals = np.add.reduceat(counts, starts)
    return pd.DataFrame([{
        "bucket": group["bucket"].iloc[0], "tokens": totals.sum(), "types": len(totals), "words": _packed_hashes(words),
        "sizes": packed(np.diff(np.r_[starts, len(word)]).astype("<u4")), "totals": packed(totals),
        "contexts": _packed_hashes(contexts), "uses": packed(uses.astype("<u4")), "counts": packed(counts),
        "singles": _counts_of_counts(totals).tobytes(), "pairs": _counts_of_counts(counts).tobytes(),
    }])


def discounts(having: np.ndarray) -> np.ndarray:
    """Good-Turing discount ratios for counts 0 to 5, and 1 for all above.

    ``having[r]`` is how many items occur r times.  Where a small corpus gives
    a ratio that is not between 0 and 1, (r - 0.5) / r stands in for it.
    """
    k = LARGEST_DISCOUNTED
    r = np.arange(1, k + 1)
    ratios = np.ones(k + 2)
    ratios[1 : k + 1] = (r - 0.5) / r
    if having[1]:
        above = (k + 1) * having[k + 1] / having[1]
        with np.errstate(divide="ignore", invalid="ignore"):
            turing = ((r + 1) * having[r + 1] / (r * having[r]) - above) / (1 - above)
        good = np.isfinite(turing) & (turing > 0) & (turing < 1)
        ratios[1 : k + 1][good] = turing[good]
    return ratios


def discounted(counts: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Counts after discounting."""
    return counts * ratios[np.minimum(counts, LARGEST_DISCOUNTED + 1)]


def unknown_share(n: int, having: np.ndarray, ratios: np.ndarray) -> tuple[float, float]:
    """p of the unknown word, and the factor that makes discounted counts p(w) of seen words.

    The unknown word gets what the discounts leave, and at least 1 / (n + 2).
    """
    r = np.arange(LARGEST_DISCOUNTED + 1)
    kept = n - float((r * having[r] * (1 - ratios[r])).sum())
    unknown = max(1 - kept / n, 1 / (n + 2)) if n else 1.0
    return unknown, (1 - unknown) / kept if n else 0.0


def _context_sums(
    batches: Iterator[pa.RecordBatch], buckets: int, unit: float, singles: np.ndarray, pairs: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """For each context of a model row: the discounted count and the p(w) of the row's words seen after it.

    One row goes to each bucket of contexts, with the bucket that it is from.
    """
    for batch in batches:
        for row in batch.to_pylist():
            contexts, uses = unpacked_hashes(row["contexts"]), unpacked(row["uses"], "<u4")
            p = discounted(unpacked(row["totals"], "<i8"), singles) * unit
            kept = np.bincount(uses, discounted(unpacked(row["counts"], "<i8"), pairs))
            seen = np.bincount(uses, np.repeat(p, unpacked(row["sizes"], "<u4")))
            cuts = _bucket_cuts(contexts, buckets)
            rows = [
                (i, row["bucket"], _packed_hashes(contexts[a:b]), packed(kept[a:b]), packed(seen[a:b]))
                for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < b
            ]
            columns = zip(*rows, strict=True)
            kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 3]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["bucket", "source", "contexts", "kept", "seen"],
            )


def _weigh(sums: pd.DataFrame, model: pd.DataFrame) -> pd.DataFrame:
    """Back-off weights of one bucket's contexts.

    A row without source has log10 alpha of all words of the bucket.  For each
    model row that asked there is one with log10 (factor / alpha) of its contexts.
    A word is a context as often as it is a token, so its total serves for both.
    """
    words, totals = unpacked_hashes(model["words"].iloc[0]), unpacked(model["totals"].iloc[0], "<i8")
    places = [np.searchsorted(words, unpacked_hashes(c)) for c in sums["contexts"]]
    kept, seen = np.zeros(len(words)), np.zeros(len(words))
    for at, more_kept, more_seen in zip(places, sums["kept"], sums["seen"], strict=True):
        kept[at] += unpacked(more_kept, "<f8")
        seen[at] += unpacked(more_seen, "<f8")
    factor, alpha = map(np.log10, back_off(totals, kept, seen))
    bucket = model["bucket"].iloc[0]
    rows = [(bucket, None, packed(alpha))]
    rows += [(to, bucket, packed((factor - alpha)[at])) for to, at in zip(sums["source"], places, strict=True)]
    return pd.DataFrame(rows, columns=["bucket", "source", "weights"]).astype({"source": "Int32"})


def back_off(counts: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each context: the factor of its discounted counts, and alpha.

    A context whose counts are all too large to be discounted still leaves
    1 / (count + 2) to words not seen after it.  An unseen context has alpha 1.
    """
    known = counts > 0
    left = 1 - kept / np.maximum(counts, 1)
    rest = np.maximum(left, 1 / (counts + 2))
    factor = np.where(known, (1 - rest) / np.maximum(kept, 1e-300), 0.0)
    return factor, np.where(known, rest / np.maximum(1 - seen, 1e-300), 1.0)


def _ask(batches: Iterator[pa.RecordBatch], buckets: int, salts: list[int]) -> Iterator[pa.RecordBatch]:
    """Each block's tokens by bucket: words, contexts and places of documents in the block."""
    names = ["bucket", "words", "sizes", "contexts", "uses", "places", "block", "salt", "ids"]
    kinds = [pa.int32(), *[pa.binary()] * 5, pa.int64(), pa.int32(), pa.binary()]
    for number, batch in enumerate(slices(batches, "text", 65_536, BLOCK_BYTES)):
        block = (TaskContext.get().partitionId() << 32) + number
        texts = [token_hashes(t) for t in text_bytes(batch.column("text"))]
        types, own, before = _block_tokens(texts)
        places = np.repeat(np.arange(len(texts), dtype="<u2"), [len(t) for t in texts])
        order = np.argsort(own, kind="stable")
        own, before, places = own[order], before[order], places[order]
        cuts, rows = np.searchsorted(own, _bucket_cuts(types, buckets)), []
        for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if a < b:
                rows.append((i, *_sent(types, own[a:b], before[a:b]), packed(places[a:b]), block, block % salts[i], None))
        ids = batch.column("doc_id").fill_null(_NO_ID).to_numpy()
        rows.append((number % buckets, b"", b"", b"", b"", b"", block, 0, ids.tobytes()))
        columns = zip(*rows, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def _found(values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is in ascending ``values`` (0 if it is not), and whether it is."""
    at = np.searchsorted(values, wanted)
    at[at == len(values)] = 0
    return at, values[at] == wanted if len(values) else np.zeros(len(wanted), bool)


def _answer(
    asked: pd.DataFrame, model: pd.DataFrame, n: int, types: int, unknown: float, unit: float,
    singles: np.ndarray, pairs: np.ndarray,
) -> pd.DataFrame:
    """Sums over each block's documents of what this bucket's tokens add to them.

    Each token is the context of one token of its text (the end token that of
    the first), so it adds its own alpha, and p(w) as if its pair were unseen.
    A seen pair adds what its probability differs from that.
    """
    held = model[model["words"].notna()]
    words = contexts = np.zeros(0, np.uint64)
    totals = keys = np.zeros(0, np.int64)
    alpha = gain = np.zeros(0)
    if len(held):
        row, weights = held.iloc[0], model[model["weights"].notna()]
        words, totals, contexts = unpacked_hashes(row.words), unpacked(row.totals, "<i8"), unpacked_hashes(row.contexts)
        alpha = unpacked(weights.loc[weights["source"].isna(), "weights"].iloc[0], "<f8")
        ratio = np.concatenate([unpacked(w, "<f8") for w in weights.dropna(subset="source").sort_values("source")["weights"]])
        uses = unpacked(row.uses, "<u4")
        word = np.repeat(np.arange(len(words)), unpacked(row.sizes, "<u4"))
        keys = word * len(contexts) + uses
        p_word = np.log10(discounted(totals, singles) * unit)
        gain = np.log10(discounted(unpacked(row.counts, "<i8"), pairs)) + ratio[uses] - p_word[word]
    out = []
    for row in asked.itertuples():
        if row.ids is not None:
            out.append((row.block, row.ids, None))
            continue
        own, sizes = unpacked_hashes(row.words), unpacked(row.sizes, "<u4")
        uses, places = unpacked(row.uses, "<u4"), unpacked(row.places, "<u2")
        at, known = _found(words, own)
        total, chance = np.zeros(len(own), np.int64), np.full(len(own), np.log10(unknown))
        total[known], chance[known] = totals[at[known]], p_word[at[known]] + alpha[at[known]] if known.any() else 0
        base, chance = np.log10((total + 1) / (n + types + 1)), np.repeat(chance, sizes)
        context, met = _found(contexts, unpacked_hashes(row.contexts))
        pair, seen = _found(keys, np.repeat(at, sizes) * len(contexts) + context[uses])
        seen &= np.repeat(known, sizes) & met[uses]
        chance[seen] += gain[pair[seen]]
        sums = np.stack([np.bincount(places, v) for v in (np.ones(len(places)), np.repeat(known, sizes), np.repeat(base, sizes), chance)])
        out.append((row.block, None, sums.tobytes()))
    return pd.DataFrame(out, columns=["block", "ids", "sums"])


def _per_document(group: pd.DataFrame) -> pd.DataFrame:
    ids = np.frombuffer(group["ids"].dropna().iloc[0], np.int64)
    total = np.zeros((4, len(ids)))
    for packed in group["sums"].dropna():
        sums = np.frombuffer(packed, np.float64).reshape(4, -1)
        total[:, : sums.shape[1]] += sums
    doc_ids = pd.array(ids, dtype="Int64")
    doc_ids[ids == _NO_ID] = pd.NA
    return pd.DataFrame({
        "doc_id": doc_ids, "n_tokens": total[0].astype(np.int64), "n_known": total[1].astype(np.int64),
        "base_score": total[2], "score": total[3],
    })


def _buckets(docs: DataFrame) -> int:
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The model table of a corpus: one written row per bucket of words."""
    rows = id_and_text(docs, id_col, text_col).select("text")
    counts = rows.mapInArrow(partial(_count, buckets=_buckets(docs)), _COUNTS)
    return written(counts.groupBy("bucket").applyInPandas(_merge, _MODEL), "katz")


def statistics(model: DataFrame) -> dict:
    """What scoring needs of the whole model: totals, discounts and the share of the unknown word."""
    rows = model.select("tokens", "types", "singles", "pairs").collect()
    singles, pairs = (
        np.sum([np.frombuffer(r[name], np.int64) for r in rows] or [np.zeros(LARGEST_DISCOUNTED + 3)], axis=0)
        for name in ("singles", "pairs")
    )
    n, of_word, of_pair = sum(r.tokens for r in rows), discounts(singles), discounts(pairs)
    unknown, unit = unknown_share(n, singles, of_word)
    return {"n": n, "types": sum(r.types for r in rows), "unknown": unknown, "unit": unit, "singles": of_word, "pairs": of_pair}


def context_weights(model: DataFrame, stats: dict, buckets: int) -> DataFrame:
    """Back-off weights by bucket of contexts, and for each model row those of its contexts."""
    sums = partial(_context_sums, buckets=buckets, unit=stats["unit"], singles=stats["singles"], pairs=stats["pairs"])
    return (
        model.mapInArrow(sums, _SUMS).groupBy("bucket")
        .cogroup(model.select("bucket", "words", "totals").groupBy("bucket"))
        .applyInPandas(_weigh, _WEIGHTS)
    )


def scored(docs: DataFrame, model: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every text under a model that :func:`train` made.

    Returns doc_id, n_tokens (words and one end token), n_known (tokens seen in
    training), train_tokens, base_score (add-one unigram model) and score.  A
    null or empty text is its end token alone.  Rows that repeat an id are
    scored one by one.  With an empty model every token is the unknown word.
    A bucket that holds far more tokens than others is answered by several
    tasks, each for some of the blocks of documents.
    """
    stats, held = statistics(model), {r.bucket: r.tokens for r in model.select("bucket", "tokens").collect()}
    buckets = _buckets(docs)
    usual = 2 * max(1, stats["n"] // buckets)
    salts = [1 + held.get(i, 0) // usual for i in range(buckets)]
    copies = docs.sparkSession.createDataFrame(
        [(i, salt) for i, n in enumerate(salts) for salt in range(n)], "bucket int, salt int"
    )
    asked = id_and_text(docs, id_col, text_col).mapInArrow(partial(_ask, buckets=buckets, salts=salts), _REQUEST)
    answers = (
        asked.groupBy("bucket", "salt")
        .cogroup(
            model.select("bucket", "words", "sizes", "totals", "contexts", "uses", "counts")
            .unionByName(context_weights(model, stats, buckets), allowMissingColumns=True)
            .join(F.broadcast(copies), "bucket").groupBy("bucket", "salt")
        )
        .applyInPandas(
            lambda left, right: _answer(left, right, **stats), "block long, ids binary, sums binary"
        )
    )
    return answers.groupBy("block").applyInPandas(
        _per_document, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    ).withColumn("train_tokens", F.lit(stats["n"]).cast("long"))
