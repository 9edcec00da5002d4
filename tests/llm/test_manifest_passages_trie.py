"""The Merkle manifest, passage dedup and the conversation tree against plain
restatements. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewatch.llm import jobs
from tablewatch.llm.conversation_trie import prefix_trie
from tablewatch.llm.deep_shallow import groups_by_depth, suffix_order
from tablewatch.llm.merkle_manifest import folded, leaf_digest, merkle_manifest, proof_digest
from tablewatch.llm.passage_dedup import drop_repeated_passages

DOCS = "doc_id long, lang string, text string, path string, kept string"


def _sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_sha(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0]


def _field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def test_manifest_equals_a_plain_tree(spark):
    pick = random.Random(1)
    ids = [*range(70), *(pick.randrange(-(2**62), 2**62) for _ in range(40)), 2**63 - 1, -(2**63)]
    rows = [(i, pick.choice([None, "", "en", "ü", "e"]), pick.choice([None, "", "Text é"]), "p", "k") for i in ids]
    leaf = leaf_digest(["doc_id", "text"])
    out = merkle_manifest(spark.createDataFrame(rows, DOCS), leaf, keep={"found": leaf_digest(["doc_id", F.lit("else")])})
    found = {r.doc_id: r for r in out.withColumns({"back": folded(F.col("leaf")), "wrong": folded(F.col("found")), "proof": proof_digest()}).collect()}
    groups = {}
    for i, lang, text, *_ in sorted(rows):
        groups.setdefault(lang, []).append(_sha(_field(i), _field(text)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: _root(groups[lang]) for lang in order}
    root = _root([subroots[lang] for lang in order])
    assert len(found) == len(rows)
    for i, lang, text, *_ in rows:
        r = found[i]
        assert (r.subroot, r.root, r.back) == (subroots[lang], root, root) and r.wrong != root
        assert r.proof == _sha(*[level.before + level.after for level in r.path])


def test_manifest_of_repeated_and_missing_ids(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (2, "en", "b"), (2, "en", "other"), (None, "en", "c")]
    docs = spark.createDataFrame([(*r, None, None) for r in rows], DOCS)
    found = merkle_manifest(docs, leaf_digest(["text"]))
    slots = [_sha(_field("a")), min(_sha(_field("b")), _sha(_field("other")))]
    for r in found.withColumn("back", folded(F.col("leaf"))).collect():
        if r.doc_id is None:
            assert (r.root, r.path) == (None, None)
        else:
            assert r.root == _root(slots) and (r.back == r.root) == (r.leaf in slots)
    assert found.count() == 5
    assert merkle_manifest(docs.limit(0), leaf_digest(["text"])).count() == 0


def test_suffixes_sort_like_bytes():
    pick = np.random.default_rng(3)
    for round_ in range(60):
        n, width = pick.integers(1, 120), pick.integers(1, 60)
        texts = pick.integers(0, 2 + round_ % 2, (n, width)).astype(np.uint8)
        texts[: n // 2, : width * 9 // 10] = texts[0, : width * 9 // 10]
        ordered = [texts[i].tobytes() for i in suffix_order(texts)]
        assert ordered == sorted(t.tobytes() for t in texts)
        sizes = pick.integers(0, width + 1, n)
        groups = groups_by_depth(np.where(np.arange(width) < sizes[:, None], texts, 0).astype(np.uint8), sizes)
        for depth in (0, 1, width // 2, width):
            long = np.flatnonzero(sizes >= depth)
            number = groups(depth)[long]
            starts = [texts[i, :depth].tobytes() for i in long]
            assert len(set(zip(number.tolist(), starts))) == len(set(number.tolist())) == len(set(starts))


def _without_repeats(rows, size):
    """(id, text) -> (kept, removed, spans), by looking up every string."""
    first = {}
    for i, text in sorted(((i, t) for i, t in rows if i is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        for at in range(len(data) - size + 1):
            first.setdefault(data[at : at + size], i)
    out = {}
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - size + 1 if i is not None else 0):
            if first[data[at : at + size]] < i:
                gone.update(range(at, at + size))
        spans = sum(at - 1 not in gone for at in gone)
        out[i, text] = (bytes(x for at, x in enumerate(data) if at not in gone), len(gone), spans)
    return out


@pytest.mark.parametrize("size", [32, 50, 90])
def test_repeated_passages_equal_a_plain_search(spark, size):
    pick = random.Random(size)
    words = "the of river stone quick brown über naïve 日本 lamp".split()
    prose = lambda n: " ".join(pick.choices(words, k=n)) + str(pick.random())
    passage, notice = prose(30), prose(14)
    rows = [(i, prose(8) + passage[pick.randint(0, 20) :][: pick.randint(60, 200)] + prose(9)) for i in range(0, 40, 2)]
    # Very many different surroundings of one notice, repeats in one text, runs of one character.
    rows += [(100 + i, prose(3) + notice + prose(3)) for i in range(90)]
    rows += [(300, notice * 3), (301, notice * 2), (302, "x" * 400), (303, "x" * 300 + "y"), (304, "x" * 30)]
    rows += [(5, None), (7, ""), (9, passage), (9, passage), (9, "other " + passage), (None, passage), (500, passage + notice)]
    docs = spark.createDataFrame([(i, None, t, "p", "k") for i, t in rows], DOCS)
    want = _without_repeats(rows, size)
    found = drop_repeated_passages(docs, min_bytes=size).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (bytes(r.kept), r.n_removed, r.n_spans) == want[r.doc_id, r.text]
    assert drop_repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_the_odd_documents(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    want = {i: (len((t or "").encode()), n, spans, hashlib.sha256(kept).hexdigest()) for (i, t), (kept, n, spans) in _without_repeats(rows, 50).items()}
    assert {r.doc_id: tuple(r)[1:] for r in jobs.repeated_passages(spark, odd).collect()} == want


def _trie(convs):
    """One tuple per node, by plain recursion over prefixes."""
    members = {}
    for c in sorted(convs):
        for depth in range(len(convs[c]) + 1):
            members.setdefault(tuple(convs[c][:depth]), []).append(c)
    kids, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        if node not in kids:
            leaves[node] = 1
        saved[node] = saved.get(node, 0) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        if node:
            up = node[:-1]
            kids[up] = kids.get(up, 0) + 1
            leaves[up], saved[up] = leaves.get(up, 0) + leaves[node], saved.get(up, 0) + saved[node]
    ends = lambda node: _sha(",".join(str(c) for c in members[node] if len(convs[c]) == len(node)))
    return sorted(
        (members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), kids.get(n, 0), leaves[n], saved[n], ends(n)) for n in members
    )


def test_conversation_tree_equals_plain_recursion(spark):
    pick = random.Random(4)
    say = lambda: (pick.choice(["user", ""]), pick.choice(["hi", "é", "", "why"]))
    convs = {c: [say() for _ in range(pick.randint(1, 5))] for c in range(120)}
    # A long chain that grows by one conversation per turn, and a long one alone.
    long = [("user", f"turn {i}") for i in range(60)]
    convs |= {1000 + i: long[:i] for i in range(1, 60)} | {5000: [*long[:30], *[("bot", str(i)) for i in range(300)]], -7: [], 9000: []}
    turns = [(c, i, role or None, text or None, "x") for c in convs for i, (role, text) in enumerate(convs[c])]
    pick.shuffle(turns)
    table = spark.createDataFrame(turns + [(None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in convs] + [(None,)], "conv_id long")
    found = prefix_trie(table, ids).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, found)) == _trie(convs)
    assert prefix_trie(table.limit(0)).count() == 0


def test_equal_turns_are_ordered_by_role_and_text(spark):
    turns = [(1, None, "b", "x"), (1, None, "a", "y"), (1, 3, "a", "z"), (1, 3, "a", "z"), (2, 0, "a", "y"), (2, 1, "b", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = prefix_trie(table).fillna(-1, "parent_conv_id").collect()
    assert sorted(map(tuple, found)) == _trie({1: [("a", "y"), ("b", "x"), ("a", "z"), ("a", "z")], 2: [("a", "y"), ("b", "x")]})
