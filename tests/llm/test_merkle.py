"""The manifest against a plain tree built level by level."""

from __future__ import annotations

import random
import zlib
from hashlib import sha256

import pytest

from shelfstats.llm import merkle


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The root of ``nodes`` and each one's siblings on the way there, by (left, right)."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for i, node in enumerate(at):
            run, slot = runs[node // 3], node % 3
            paths[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        at = [node // 3 for node in at]
        nodes = [H(*run) for run in runs]
    return nodes[0], paths


def plain(rows):
    """Leaf, subroot, root and path of every (doc_id, source, lang, n_chars, text)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, leaf(r)) for r in rows if r[1] == source))
        trees.append((leaves, *climb([x[2] for x in leaves])))
    root, above = climb([tree[1] for tree in trees])
    return sorted(((d if known else None, digest, subroot, root, path + up)
                   for (leaves, subroot, paths), up in zip(trees, above, strict=True)
                   for (known, d, digest), path in zip(leaves, paths, strict=True)), key=str)


SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, leaf int, pos int"


def check(spark, rows):
    got = merkle.manifest(spark.createDataFrame([(*r, 1, 2) for r in rows], SCHEMA)).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path]) for r in got),
                  key=str) == plain(rows)


@pytest.mark.parametrize("sizes", [[1], [3], [4], [1, 2, 10, 9], [28, 5, 82]])
def test_equals_plain_tree(spark, monkeypatch, sizes):
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    rows = [(i * 7 % 1000 + 1000 * s, f"s{s}", "en", i, f"text {i}") for s, n in enumerate(sizes) for i in range(n)]
    random.Random(1).shuffle(rows)
    check(spark, rows)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, "", "de", 0, ""), (2, "", "de", 0, ""), (2, "", "de", 1, "ü\n"),
            (None, "é", "fr", 3, "x" * 3_000_000), (-5, "é", "fr", 3, "a"), (7, "z", None, 3, "a"),
            (8, "\U0001f642", "en", 3, "a"), (9, "～", "en", 3, "a")]
    check(spark, rows)
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).count() == 0


def test_changed_documents_fail(spark, small_dir):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    got = merkle.tampering_check(spark, small_dir).collect()
    assert len(got) == len(docs) and len({r.root for r in got}) == 1
    want = {d: (digest, subroot, root, H(*(left + right for left, right in path)))
            for d, digest, subroot, root, path in plain(
                [(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs.values()])}
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]
        hit = zlib.crc32(str(r.doc_id).encode()) % 2 == 0 and "\n" in (docs[r.doc_id].text or "")
        assert r.verified == (not hit) == (r.folded_root == r.root)
    assert {r.verified for r in got} == {True, False}
