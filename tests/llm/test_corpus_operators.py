"""The corpus operators against plain restatements, round trips and held-out
accuracy. All rows below are made up for the tests, secrets included."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import math
import os
import random
import tempfile
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewatch.llm import (
    decontamination,
    language_id,
    line_dedup,
    quality,
    secret_scan,
    sentencepiece_text,
    simhash,
    token_files,
    vector_dedup,
    web_archive,
)
from tablewatch.llm.components import component_roots

DOCS = "doc_id long, text string, lang string, owner string, kept string, n_lines string"
WORDS = "the of river stone quick brown über naïve 日本 lamp seven tower walks under".split()


def _folder() -> str:
    return tempfile.mkdtemp(prefix="tablewatch-test-")


def _docs(spark, texts):
    """Documents with more columns, some named like the operators' own."""
    return spark.createDataFrame([(i, t, None, "o", "k", "n") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    prose = [" ".join(pick.choices(WORDS, k=pick.randint(1, 90))) for _ in range(60)]
    odd = [None, "", " ", "\n\n", "a", "x" * 50_000, prose[0], prose[0], prose[1] + " end", "Tab\there  two\n \n", "🎉 é"]
    return prose + odd


def _groups(links, nodes):
    """Node -> smallest connected node, by plain search."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(3)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (1, 2), (2, 1)]
    links += [(pick.randrange(1000, 1100), pick.randrange(1000, 1100)) for _ in range(60)]
    found = component_roots(spark.createDataFrame(links + [(None, 3)], "a long, b long")).collect()
    want = _groups(links, {x for link in links for x in link})
    roots = {}
    for r in found:
        roots.setdefault(r.root, set()).add(r.node)
    assert {frozenset(v) for v in roots.values()} == {
        frozenset(n for n in want if want[n] == c) for c in set(want.values()) if c != 5
    }
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_repeated_lines_stay_only_in_the_largest_id(spark):
    line = "  Shared Footer, all rights  "
    rows = [line + "\nown", "x\n" + line.upper() + "\n" + line, "short\n" + line.strip(), "short\n" + line + "\n" + line, None, ""]
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(_docs(spark, rows)).collect()}
    assert [out[i].text for i in range(6)] == ["own", "x", "short", rows[3], "", ""]
    assert [out[i].n_dropped for i in range(6)] == [1, 2, 1, 0, 0, 0]
    assert [out[i].n_lines for i in range(6)] == [2, 3, 2, 3, 1, 1]
    assert out[0].owner == "o" and out[0].kept == "k"
    # The same document twice is one document.
    twice = spark.createDataFrame([(1, line), (1, line), (2, line), (None, line)], "doc_id long, text string")
    assert {r.n_dropped for r in line_dedup.drop_repeated_lines(twice).collect()} == {0}
    assert line_dedup.drop_repeated_lines(_docs(spark, [])).count() == 0


def test_simhash_groups_equal_all_pairs(spark, texts):
    near = [texts[5] + " lamp" * k for k in range(1, 5)]
    rows = {r.doc_id: r for r in simhash.near_duplicates(_docs(spark, texts + near)).collect()}
    prints = {i: int(r.fingerprint, 16) for i, r in rows.items()}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in rows.items()} == _groups(links, prints)
    assert prints[60] == 0 and prints[66] == prints[0]


def test_ball_hashing_finds_every_link_when_buckets_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_VARIANTS", 20_000)
    monkeypatch.setattr(simhash, "BLOCK_VARIANTS", 3_000)
    pick = random.Random(9)
    base = pick.getrandbits(64)
    values = {base ^ sum(1 << b for b in pick.sample(range(64), k)) for k in range(9) for _ in range(12)}
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    links = simhash.fingerprint_links(spark.createDataFrame(signed, "fingerprint long"), 4).collect()
    mask = (1 << 64) - 1
    got = [(r.a & mask, r.b & mask) for r in links]
    want = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    assert _groups(got, values) == _groups(want, values)


def test_benchmark_windows_equal_a_plain_search(spark, texts):
    pick = random.Random(8)
    items = [(i, " ".join(pick.choices(WORDS[:6], k=pick.randint(1, 30)))) for i in range(12)] + [(50, None), (51, "?!"), (52, "seven tower")]
    docs = texts + [" ".join(pick.choices(WORDS[:6], k=300)) for _ in range(5)] + [f"So: {items[3][1].upper()}! End."]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = [w.decode() for w in decontamination.words_of((text or "").encode())]
        for at in range(max(1, len(words) - 9)) if words else ():
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    for limit in (decontamination.WORDS_PER_PASS, 60):
        found, name = decontamination.benchmark_overlap(_docs(spark, docs), bench, words_per_pass=limit)
        for r in found.select("text", f"{name}.*").collect():
            words = [w.decode() for w in decontamination.words_of((r.text or "").encode())]
            hit, owners = set(), set()
            for window, ids in windows.items():
                for at in range(len(words) - len(window) + 1):
                    if tuple(words[at : at + len(window)]) == window:
                        hit.update(range(at, at + len(window)))
                        owners |= ids
            assert (r.n_words, r.n_hit, r["items"]) == (len(words), len(hit), sorted(owners))


def test_decontamination_cuts_passages_and_keeps_clean_documents(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    clean = "a b c d e f g h i j k l m n"
    rows = [clean, f"{clean}, {passage.title()}. {clean}", passage, None, ""]
    out = {r.doc_id: r.text for r in decontamination.decontaminate(_docs(spark, rows), bench).collect()}
    assert out == {0: clean, 1: f"{clean}, . {clean}", 3: None, 4: ""}


def test_languages_of_held_out_texts(spark):
    pick = random.Random(2)
    words = {"xx": "kala malo tiku rana soli".split(), "yy": "brunt schlag kraft wurst".split()}
    rows = [(i, " ".join(pick.choices(words[k], k=20)), k) for i in range(40) for k in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    prototypes = language_id.language_prototypes(docs.where("doc_id < 20"))
    tests = docs.where("doc_id >= 20").union(spark.createDataFrame([(90, None, "und"), (91, "12 !?", "und"), (92, "", "und")], docs.schema))
    for r in tests.withColumn("found", language_id.identify(tests, prototypes)).collect():
        assert r.found.lang == r.lang and 0 <= r.found.score <= 1
    nothing = language_id.language_prototypes(docs.limit(0))
    assert {r[0] for r in docs.select(language_id.identify(docs, nothing)["lang"]).collect()} == {"und"}


def test_factorisation_margin_equals_all_pairs():
    pick = np.random.default_rng(1)
    size = quality.BUCKETS + quality.STRUCTURE + quality.METADATA
    machine = quality.FactorisationMachine(0.3, pick.normal(size=size), pick.normal(size=(size, quality.FACTORS)))
    at, value = quality.features("a b c a é!".encode(), [3.0, None])
    pairs = sum(machine.factors[at[i]] @ machine.factors[at[j]] * value[i] * value[j] for i in range(len(at)) for j in range(i))
    assert math.isclose(machine.margin(at, value), 0.3 + machine.weights[at] @ value + pairs, rel_tol=1e-4)


def test_quality_of_held_out_texts(spark):
    pick = random.Random(4)
    good = lambda: " ".join(pick.choices(WORDS, k=40)) + "."
    rows = [(i, good() if i % 2 else good().replace(" ", "### "), i % 2) for i in range(400)]
    docs = spark.createDataFrame([(i, t, 9.0) for i, t, _ in rows] + [(999, None, None)], "doc_id long, text string, size double")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows if i < 300] + [(5, None), (7777, 1)], "doc_id long, quality int")
    machine = quality.fit_quality(docs, labels, "quality", metadata=("size",))
    found = {r[0]: r[1] for r in docs.select("doc_id", quality.quality_score(docs, machine, metadata=("size",))).collect()}
    assert np.mean([(found[i] >= 0.5) == q for i, _, q in rows if i >= 300]) > 0.95
    assert 0 <= found[999] <= 1


def test_token_files_round_trip(spark, texts):
    path, tokenizer = os.path.join(_folder(), "ids"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [*texts, "One.<|endoftext|> Two  <|endoftext|>\nthree", "<|endoftext|>", "<|endoftext"]
    token_files.write_token_files(_docs(spark, texts), path, tokenizer)
    found = token_files.with_starts(token_files.read_token_files(spark, path), path).orderBy("doc_id").collect()
    plain, start = Tokenizer.from_file(tokenizer), 0
    for i, (r, text) in enumerate(zip(found, texts, strict=True)):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (r.doc_id, r.start, r.n_ids) == (i, start, len(ids))
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("top", [1, 2, 255, 50_257, 2**31, 2**32])
def test_blocks_give_back_their_ids(top):
    pick = np.random.default_rng(top)
    for n in (1, 2, 63, 1000, token_files.BLOCK):
        ids = np.where(pick.random(n) < 0.95, pick.integers(0, min(top, 900), n), pick.integers(0, top, n)).astype(np.uint32)
        assert np.array_equal(token_files.unpack_block(b"??" + token_files.pack_block(ids), 2), ids)


def test_sentencepiece_ids_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = _docs(spark, [*texts, "  two  spaces ", "<s> <0x41> ▁"])
    judge = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in docs.withColumn("found", sentencepiece_text.encode_and_decode(docs, path)).collect():
        ids = judge.encode(r.text or "")
        assert r.found.ids == ids and r.found.decoded == judge.decode(ids)
        assert r.found.agrees is True
    assert docs.limit(0).select(sentencepiece_text.encode_and_decode(docs, path)).count() == 0


@pytest.mark.parametrize("kind", [sentencepiece_text.UNIGRAM, sentencepiece_text.BPE])
def test_small_models_encode_like_the_library(kind, monkeypatch):
    # Short parts, so that texts are cut.
    monkeypatch.setattr(sentencepiece_text, "BLOCK_CHARS", 100)
    proto = sentencepiece_text.messages.ModelProto()
    add = lambda piece, score, kind=1: proto.pieces.add(piece=piece, score=score, type=kind)
    add("<unk>", 0, 2), add("<s>", 0, 3), add("</s>", 0, 3)
    for code in range(256):
        add(f"<0x{code:02X}>", 0, 6)
    words = ["▁", "r", "i", "v", "e", "ri", "er", "ve", "▁r", "▁ri", "ver", "river", "▁river", "t", "h", "▁t", "th", "▁th", "▁the", "▁▁"]
    # Three spaces can be cut in two ways of equal score, so a unigram model
    # goes without the double mark here.
    for rank, piece in enumerate(words[: None if kind == sentencepiece_text.BPE else -1]):
        add(piece, -1.0 - rank * 0.37 if kind == sentencepiece_text.BPE else -9.0 + len(piece) + rank * 0.01)
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = kind, True
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    proto.normalizer_spec.remove_extra_whitespaces = False
    codec, judge = sentencepiece_text.PieceCodec(proto.SerializeToString()), sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    pick = random.Random(7)
    texts = ["", " ", "the river", "é日 river", *("".join(pick.choices("rivet h é", k=pick.randint(1, 90))) for _ in range(200))]
    ids = codec.encode(texts)
    assert [x.tolist() for x in ids] == judge.encode(texts)
    assert codec.decode(ids) == judge.decode([x.tolist() for x in ids])


def test_every_text_is_verified_by_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = [f"the river {i}" + "  " * (i % 3 == 0) for i in range(60)]
    for remembered in (0, 20, 1000):
        codec = sentencepiece_text.PieceCodec(model, remembered)
        assert all(agrees is True for _, agrees in codec.encode_verified(texts))
        # A library that gives other ids for one word, made up for the test.
        codec, judge = sentencepiece_text.PieceCodec(model, remembered), codec.judge
        other = lambda text: judge.encode(text) + [5] * ("17" in text)
        codec.judge = type("Judge", (), {"encode": lambda self, x: other(x) if isinstance(x, str) else [other(t) for t in x]})()
        for _ in range(2):
            assert [i for i, (_, agrees) in enumerate(codec.encode_verified(texts)) if not agrees] == [17]


def test_secrets_equal_a_plain_search_and_blobs_are_read_once(spark):
    key = "0123456789abcdef" * 2
    texts = [f"é token: abcdef {key}", "PASSWORD=short", f"AKIA{'A1' * 9} api_key='a/b+c='", None, "", "token: secret: abcdefgh", f"é token: abcdef {key}"]
    ledger = _folder()
    spans = lambda df: {r.doc_id: sorted((f.begin, f.kind, f.end) for f in r.found) for r in df.collect()}
    out = spans(secret_scan.scan_secrets(_docs(spark, texts), ledger))
    assert out[0] == out[6] == [(2, "assign", 15), (16, "hex", 48)]
    assert out[1] == [] and out[2] == [(0, "access", 22), (23, "assign", 38)] and out[3] == out[4] == []
    assert out[5] == [(0, "assign", 13)]
    scans = spark.read.schema(secret_scan.LEDGER).parquet(os.path.join(ledger, "scans"))
    assert scans.count() == 5
    assert spans(secret_scan.scan_secrets(_docs(spark, [*texts, "new"]), ledger)) == {**out, 7: []}
    scans = spark.read.schema(secret_scan.LEDGER).parquet(os.path.join(ledger, "scans"))
    assert scans.count() == 6
    changed = [secret_scan.Rule("hex", r"[0-9a-f]{30,}", 30, version=2)]
    assert spans(secret_scan.scan_secrets(_docs(spark, texts), ledger, changed))[0] == [(16, "hex", 48)]


def test_archive_gives_back_every_page(spark):
    pages = [(3, "http://a/x y\r\nz", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b", None), (9, "http://c", ""), (4, "http://d", "big" * 9)]
    path = os.path.join(_folder(), "archive")
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archive.write_archive(table, path, dt.datetime(2024, 1, 2), min_payload=1)
    out = {r.page_id: r for r in web_archive.read_archive(spark, path).withColumn("record", web_archive.record_bytes()).collect()}
    assert {i: bytes(r.payload).decode() for i, r in out.items()} == {i: h or "" for i, _, h in pages}
    assert {i: r.refers_to for i, r in out.items()} == {1: None, 2: None, 3: 1, 4: None, 9: None}
    assert "WARC-Target-URI: http://a/x%20y%0D%0Az\r\n" in out[3].header
    assert bytes(out[4].record).endswith(b"Content-Length: 27\r\n\r\n" + b"big" * 9 + b"\r\n\r\n")
    assert spark.read.parquet(os.path.join(path, "payloads")).count() == 3


def test_equal_large_pages_are_unpacked_once(spark):
    pages = spark.range(4000).select(F.col("id").alias("page_id"), F.lit("http://a").alias("url"), F.repeat(F.lit("page "), 50_000).alias("html"))
    path = os.path.join(_folder(), "archive")
    web_archive.write_archive(pages, path, dt.datetime(2024, 1, 2))
    found = web_archive.archive_index(spark, path)
    digest = base64.b32encode(hashlib.sha1(b"page " * 50_000).digest()).decode()
    assert [tuple(r) for r in found.groupBy("payload_bytes", "payload_digest", "refers_to").count().orderBy("refers_to").collect()] == [
        (250_000, digest, None, 1), (250_000, digest, 0, 3999)
    ]
    assert web_archive.read_archive(spark, path).where(F.length("payload") == 250_000).count() == 4000


def test_a_damaged_archive_fails_the_read(spark):
    path = os.path.join(_folder(), "archive")
    web_archive.write_archive(spark.createDataFrame([(1, "u", "x")], "page_id long, url string, html string"), path, dt.datetime(2024, 1, 2))
    stored = spark.read.parquet(os.path.join(path, "payloads")).withColumn("payload_sha256", F.lit(b"other"))
    broken = os.path.join(_folder(), "archive")
    stored.write.parquet(os.path.join(broken, "payloads"))
    spark.read.parquet(os.path.join(path, "records")).write.parquet(os.path.join(broken, "records"))
    for read in (web_archive.archive_index, web_archive.read_archive):
        with pytest.raises(Exception, match="damaged or missing"):
            read(spark, broken).collect()


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "INTERVAL", 60)
    monkeypatch.setattr(vector_dedup, "LEAF", 16)
    pick = np.random.default_rng(6)
    base = pick.normal(size=(40, 12))
    rows = np.concatenate([base[pick.integers(0, 40, 300)] + pick.normal(0, 0.12, (300, 12)), base[:5], base[:5], 3 * base[:1]])
    odd = [None, [0.0] * 12, [1.0] * 11 + [None], [1.0] * 11 + [math.nan], [1.0] * 3, []]
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    out = {r.vec_id: r for r in vector_dedup.similar_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(near)) if a < b]
    groups = _groups(links, range(len(rows)))
    assert len(links) > 100
    for i in range(len(rows)):
        assert (out[i].n_links, out[i].component_id) == (near[i].sum() - 1, groups[i])
    for i in range(1000, 1000 + len(odd)):
        assert (out[i].n_links, out[i].component_id, out[i].kept) == (0, i, True)
    assert vector_dedup.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_checksums_match_common_libraries(spark):
    row = spark.range(1).select(F.crc32(F.lit(b"abc")).alias("c"), web_archive.base32_sha1(F.lit(b"")).alias("s")).first()
    assert row.c == zlib.crc32(b"abc") and row.s == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    assert hashlib.sha1(b"").hexdigest().startswith("da39")
