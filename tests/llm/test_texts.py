"""Archives, fingerprints, quality, languages, encoding and packing on small tables."""

from __future__ import annotations

import base64
import hashlib
import os
import zlib

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from staylens.llm import bpe, language_id, packing, quality, syncmers, warc

BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORD_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Hello  world's é😀\n\n end ", None, "", "<|endoftext|>\t x", "word " * 9000]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_archives_come_back_whole(spark, scratch):
    long, shared = "é" * 90_000, "same " * 300
    pages = spark.createDataFrame(
        [(1, "http://a/", long), (2, None, shared), (3, "http://b/", shared), (4, "x", None), (None, "y", "WARC/1.1\r\n\r\n")],
        "page_id long, url string, html string",
    )
    warc.write_archive(pages, f"{scratch}/archive")
    found = warc.captured_pages(warc.read_records(spark, f"{scratch}/archive")).collect()
    assert {(r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found} == {
        (1, 180_000, "response", None), (2, 1500, "revisit", 3), (3, 1500, "response", None),
        (4, 0, "response", None), (None, 12, "response", None),
    }
    sha1 = {r.page_id: hashlib.sha1((r.html or "").encode()).hexdigest() for r in pages.collect()}
    assert {r.page_id: r.payload_digest for r in found} == sha1


def test_longer_pages_come_back_through_their_segments(spark, scratch):
    texts = {i: f"{i} é" * (i * 700) for i in range(5)}
    pages = spark.createDataFrame([(i, None, t) for i, t in texts.items()], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    records = warc.read_records(spark, f"{scratch}/archive")
    assert records.where("kind = 'continuation'").count() >= 4
    assert all(len(r.block) <= warc.SEGMENT_BYTES for r in records.collect())
    back = {bytes(r.payload).decode() for r in warc.payloads(records).where("whole").collect()}
    assert back == set(texts.values())
    lost = warc.payloads(records.where("segment != 2")).where("not whole")
    assert lost.count() == records.where("segment = 2").count() > 0


def test_an_archive_of_nothing(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archive(pages, f"{scratch}/archive")
    assert warc.captured_pages(warc.read_records(spark, f"{scratch}/archive")).count() == 0


def test_pages_that_repeat_an_id_stay_apart(spark, scratch):
    first, second = "a" * 70_000, "b" * 90_000
    pages = spark.createDataFrame([(1, first), (1, second), (0, second), (1, second)], "page_id long, html string")
    pages = pages.withColumn("url", F.lit("http://a/"))
    warc.write_archive(pages, f"{scratch}/archive")
    found = warc.captured_pages(warc.read_records(spark, f"{scratch}/archive")).collect()
    assert sorted((r.page_id, r.payload_bytes, r.record_type) for r in found) == [
        (0, 90_000, "revisit"), (1, 70_000, "response"), (1, 90_000, "response"), (1, 90_000, "response"),
    ]


def test_broken_framing_and_missing_segments():
    assert warc.unchunked(warc.chunked(b"abc" * 9000)) == b"abc" * 9000
    assert warc.unchunked(b"5\r\nab\r\n0\r\n\r\n") is None
    assert warc.unchunked(b"zz\r\n") is None


def test_anchors_do_not_depend_on_the_text_around(spark):
    passage = " ".join(f"w{i * i}" for i in range(40))
    rows = _docs(spark, [passage, f"before this {passage} and after", None, "one"])
    found = rows.select(syncmers.fingerprint(F.col("text")).alias("a")).collect()
    assert {x.hash for x in found[0].a} <= {x.hash for x in found[1].a}
    assert [len(r.a) for r in found[2:]] == [0, 1]


def test_small_edits_and_shared_passages_of_long_texts(spark):
    long, other = ([f"{name}{i * i}" for i in range(3000)] for name in "ab")
    edits = [long, [*long[:1500], "new", *long[1501:]], ["moved", *long], [*other, *long[:60]], other]
    pairs = spark.createDataFrame([(i, " ".join(long), " ".join(e)) for i, e in enumerate(edits)], "i int, a string, b string")
    prints = pairs.select("i", *(syncmers.fingerprint(F.col(c)).alias(c) for c in "ab"))
    same, edited, moved, passage, none = (r[0] for r in prints.orderBy("i").select(syncmers.likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and none == 0
    assert 0.99 < edited < 1 and 0.99 < moved
    assert 0 < passage < 0.05


def test_chain_marginals_against_all_labellings():
    good, moves = np.array([0.5, -1.0, 2.0, 0.3]), np.array([[0.7, -0.2], [0.1, 0.4]])
    weights = {}
    for code in range(8):
        y = [code >> i & 1 for i in range(3)]
        weights[code] = np.exp(np.dot(good[:3], y) + moves[y[0], y[1]] + moves[y[1], y[2]])
    expected = [sum(w for c, w in weights.items() if c >> i & 1) / sum(weights.values()) for i in range(3)]
    found, _, _ = quality.marginals(good, np.array([3, 1]), moves)
    assert np.allclose(found[:3], expected)
    assert np.isclose(found[3], 1 / (1 + np.exp(-0.3)))


def test_quality_is_learned(spark):
    """The junk lines are made up for the test."""
    texts = [f"a calm line of words {i}\nand one more" if i % 2 else f"BUY!! NOW!! {i}\nWIN!! WIN!!" for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3000, None)], "doc_id long, quality int")
    model = quality.train(_docs(spark, texts), labels)
    scores = quality.scored(_docs(spark, [*texts, None, ""]), model).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scores if r.doc_id < 80)
    assert len(scores) == 82
    assert quality.good_documents(_docs(spark, []), model).count() == 0


def test_languages(spark):
    """The two languages are made up for the test."""
    docs = spark.createDataFrame([("abab baab abba " * 9, "aa"), ("xyxy yxxy xyyx " * 9, "xx"), (None, "aa")], "text string, lang string")
    pages = spark.createDataFrame(
        [(1, "http://h.a.com/", "<html lang=xx><p>abab baab abba abab baab"), (2, None, "<p>xyxy yxxy"), (3, "", None)],
        "page_id long, url string, html string",
    )
    found = {r.page_id: r.lang for r in language_id.identified(pages, language_id.train(docs)).collect()}
    assert found[1] == "aa" and found[2] == "xx" and len(found) == 3


def test_language_and_value_shares_sum_to_one(spark):
    pages = {"de": (7.0, 1.5), "com": (2.0, 9.0), "": (0.0, 0.25)}
    lit = lambda numbers: [F.lit(float(n)) for n in numbers]
    every = lit(map(sum, zip(*pages.values(), strict=True)))
    by_value = [language_id.value_shares(lit(n), every, len(pages)) for n in pages.values()]
    rows = [*zip(*by_value, strict=True), language_id.language_shares(lit(pages["de"]), lit((0.25, 0.75)))]
    (found,) = spark.range(1).select(*(sum(r, F.lit(0.0)) for r in rows)).collect()
    assert np.allclose(found, 1)


def test_languages_of_held_out_texts(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).where("n_chars > 100")
    apart = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    pages = docs.where(apart).select(F.col("doc_id").alias("page_id"), F.lit(None).alias("url"), F.col("text").alias("html"))
    found = language_id.identified(pages, language_id.train(docs.where(~apart)))
    right = found.join(docs, found.page_id == docs.doc_id).agg(F.avg((found.lang == docs.lang).cast("int"))).first()[0]
    assert right > 0.95


def test_long_texts_are_counted_in_blocks():
    text = os.urandom(3_000_001)
    assert (language_id.trigram_counts(text) == np.bincount(language_id.trigram_ids(text), minlength=language_id.TRIGRAMS)).all()
    assert language_id.trigram_counts(b"ab").sum() == language_id.trigram_counts(b"").sum() == 0


def test_languages_without_labelled_texts(spark):
    nothing = spark.createDataFrame([], "text string, lang string")
    pages = spark.createDataFrame([(1, "http://h/", "<p>abab"), (None, None, None)], "page_id long, url string, html string")
    found = language_id.identified(pages, language_id.train(nothing)).collect()
    assert [r.lang for r in found] == ["und", "und"]


def test_encoding_round_trip_and_offsets():
    for text in TEXTS:
        ids = bpe.encode_text(text or "", BYTE_BPE)
        assert bpe.decode_ids(ids, BYTE_BPE).decode() == (text or "")
        offsets = bpe.character_offsets(ids, BYTE_BPE)
        assert not len(ids) or (offsets[0][0] == 0 and offsets[-1][1] == len(text))


def test_encoded_documents_against_another_library(spark):
    """Ids as tiktoken gives them by the same ranks, and offsets that cover each token's characters."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    other = tiktoken.Encoding("same ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    texts = [*TEXTS, "tab\t\tand\u3000wide  space\r\n it's 12,5%", "ßçø 漢字かな 👩‍👩‍👧"]
    docs = _docs(spark, texts)
    found = {r.doc_id: r for r in bpe.encoded(docs, BYTE_BPE).collect()}
    digests = {r.doc_id: r for r in bpe.round_trips(docs, BYTE_BPE).collect()}
    sha256 = lambda data: hashlib.sha256(data).hexdigest()
    for i, text in enumerate(t or "" for t in texts):
        ids, offsets = found[i].ids, np.array(found[i].offsets, "<i8")
        assert ids == other.encode_ordinary(text)
        for token, (start, end) in zip(ids, offsets.reshape(-1, 2), strict=True):
            assert other.decode_single_token_bytes(token) in text[start:end].encode()
        assert digests[i][1:] == (
            len(ids), sha256(" ".join(map(str, ids)).encode()), sha256(text.encode()), sha256(offsets.tobytes())
        )
    assert bpe.encoded(_docs(spark, []), BYTE_BPE).count() == bpe.round_trips(_docs(spark, []), BYTE_BPE).count() == 0


def test_sequences_hold_every_id_once(spark):
    found = packing.packed_sequences(_docs(spark, TEXTS), WORD_BPE, 2, length=64).collect()
    tokenizer = bpe.unit_encoder(WORD_BPE, False).tokenizer
    for i, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in pieces) == ids.tobytes()
        assert all(r.ids_crc32 == zlib.crc32(bytes(r.ids)) for r in pieces)
    places = sorted((r.sequence_id * 64 + r.offset, r.length) for r in found)
    assert [p for p, _ in places] == np.cumsum([0, *(n for _, n in places[:-1])]).tolist()
    assert packing.packed_sequences(_docs(spark, []), WORD_BPE, 2).count() == 0


def test_words_are_encoded_once_for_all_their_cases():
    encoder = bpe.UnitEncoder(WORD_BPE, False)
    # Words made up for the test: marks that join with small letters only, and special tokens in two cases.
    units = ["house!", "House!", "H\u0331aus", "h\u0331aus", "<|endoftext|>", "<|ENDOFTEXT|>", "A<|endoftext|>B", "\u00c9T\u00c9", "K2"]
    for unit in units:
        assert encoder.ids([unit.encode()]).tolist() == encoder.tokenizer.encode(unit, add_special_tokens=False).ids
    encoder.tokenizer = None  # from here on only remembered words have ids
    assert encoder.ids([b"HOUSE!"]).tolist() == encoder.ids([b"house!"]).tolist()


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(grid, bits=3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
