"""Secrets against the patterns applied as they stand, and links against all pairs.

All names, keys and passwords here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfstats.llm import credentials
from shelfstats.llm.credentials import PLAIN, ROLES, document_secrets, find_secrets, linked_parts, plain_secrets

KEY = "AKIA" + "ABCDEFGH12345678"
SECRET = "wJalrXUtnFEMIxK7MDENGxbPxRfiCYzEXAMPLEzz"


def pairs(found):
    return [tuple(map(int, span)) for span in found.T]


def direct(text):
    def spans(pattern, least, group=0):
        return [m.span() for m in re.finditer(pattern, text) if len(m[group]) >= least]
    return {"assign": spans(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                            r"([A-Za-z0-9+/_.=-]+)", 12, 2),
            "access": spans(r"AKIA[A-Z0-9]+", 18), "hex": spans(r"[0-9a-f]+", 16)}


BITS = ["password", "Token", "api_key", "apikey", "ſecret", "secret", "'", '"', " ", ": ", "=", "abcdef", "0123456789",
        "AKIA", "ABCDEFG7", "xyz", "é", "🙂", "\n", "\n \n", "user: joe", "host=db.local", "://a:b@c", "pwd=hunter", SECRET]


def test_equals_direct_patterns():
    rng = random.Random(1)
    for _ in range(20_000):
        text = "".join(rng.choices(BITS, k=rng.randint(1, 14)))
        assert {kind: pairs(found) for kind, found in plain_secrets(text).items()} == direct(text), text


def test_links_equal_all_pairs():
    rng = random.Random(2)
    seen = 0
    for _ in range(3_000):
        text = "".join(rng.choices(BITS, k=rng.randint(1, 30)))
        plain = plain_secrets(text)
        weak = {role: pairs(s) for role, s in credentials.weak_candidates(text).items()}
        known = {"identifier": pairs(plain["access"]), "secret": pairs(plain["assign"]) + pairs(plain["hex"]),
                 "endpoint": []}

        def apart(a, b):
            return a[1] <= b[0] or b[1] <= a[0]

        def close(a, b):
            gap = text[min(a[1], b[1]):max(a[0], b[0])]
            return apart(a, b) and len(gap) < 20 and not re.search(r"\n\s*\n", gap)

        want = {role: [a for a in sorted(set(weak[role])) if all(apart(a, b) for b in known[role])
                       and any(close(a, b) for other in credentials._COMPLETED_BY[role]
                               for b in known[other] + weak[other])] for role in ROLES}
        got = {role: pairs(s) for role, s in linked_parts(text, plain, 20).items()}
        assert got == want, text
        seen += sum(map(len, want.values()))
    assert seen > 1000


@pytest.mark.parametrize(("text", "parts"), [
    ("user: joe\npwd: tea4two", {"identifier": "user: joe", "secret": "pwd: tea4two"}),
    (f"{KEY} {SECRET}", {"access": KEY, "secret": SECRET}),
    ("redis://jo:tea4two@cache.local/0", {"identifier": "jo", "secret": "tea4two", "endpoint": "cache.local"}),
    ("db_host = db.local\npassword = correct-horse-battery",
     {"endpoint": "db_host = db.local", "assign": "password = correct-horse-battery"}),
    ("pwd: tea4two", {}), ("user: joe, host: db.local", {}), (SECRET, {}),
    ("user: joe\n\nIn other news, pass: granted", {}), ("user: joe" + " and so on" * 60 + " pwd: tea4two", {}),
    ("The secret of good coffee: see https://example.com for more", {})])
def test_weak_parts_count_together(text, parts):
    plain = plain_secrets(text)
    found = plain | linked_parts(text, plain)
    assert {kind: text[slice(*pairs(s)[0])] for kind, s in found.items() if s.size} == parts


def test_digest_of_documents(spark, small_dir):
    total = 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    for r in document_secrets(spark, small_dir).collect():
        want = direct(texts[r.doc_id] or "")
        assert [r.n_assign, r.n_access, r.n_hex] == [len(want[kind]) for kind in PLAIN]
        spans = sorted((start, PLAIN.index(kind), end) for kind in PLAIN for start, end in want[kind])
        listed = ",".join(f"{PLAIN[k]}:{start}:{end}" for start, k, end in spans)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        total += len(spans)
    assert total


def test_odd_rows(spark):
    long = "token = " + "a1" * 2_000_000 + " " * 1_000_000 + "password" * 100_000
    rows = [(1, None, 0), (2, "", 0), (None, KEY, 0), (3, long, 0), (4, "🙂 " + KEY, 0), (4, "🙂 " + KEY, 0)]
    got = sorted(((r.doc_id, [tuple(f) for f in r.found]) for r in find_secrets(
        spark.createDataFrame(rows, "doc_id int, text string, found int")).collect()), key=str)
    twice = (4, [(2, 22, "access")])
    assert got == [(1, []), (2, []), (3, [(0, 4_000_008, "assign"), (8, 4_000_008, "hex")]), twice, twice,
                   (None, [(0, 20, "access")])]
    assert find_secrets(spark.createDataFrame([], "doc_id int, text string")).count() == 0
