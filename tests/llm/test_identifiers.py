"""Identifiers against the patterns applied as they stand, and disguised ones by hand.

All addresses and numbers here are made up for the test.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from shelfstats.llm.identifiers import (
    KINDS, disguised_identifiers, document_identifiers, find_identifiers, luhn, plain_identifiers,
)


def direct(text):
    found = [(m.start(), 0, m.end()) for m in re.finditer(
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(m.start(), 1, m.end()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub(r"\D", "", m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 10 <= len(re.sub(r"[^0-9]", "", m[0])) <= 15]
    return sorted(found)


def test_equals_direct_patterns():
    rng = random.Random(1)
    bits = ["a", "_", "@", ".", "b.c", "@x.y", "-", " ", "+", "12", "255", "1.2.3.4", "(", "4111 1111 1111 1111",
            "0", "٣", "é", "+1 (555) 010-9999", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 14)))
        assert [(s.start, s.kind, s.end) for s in plain_identifiers(text)] == direct(text), text


@pytest.mark.parametrize(("text", "kind", "part"), [
    ("write to jo.doe (at) example [dot] com today", "email", "jo.doe (at) example [dot] com"),
    ("ask jo at mail dot example dot org, please", "email", "jo at mail dot example dot org"),
    ("jоe@exаmple.com", "email", "jоe@exаmple.com"),
    ("call plus one five five five zero one zero nine nine nine nine now", "phone",
     "plus one five five five zero one zero nine nine nine nine"),
    ("host １９２.168.0.1!", "ip", "１９２.168.0.1"),
    ("ask eight dot eight dot eight dot eight first", "ip", "eight dot eight dot eight dot eight"),
    ("host one zero dot zero dot zero dot one is up", "ip", "one zero dot zero dot zero dot one"),
])
def test_disguises(text, kind, part):
    assert [(KINDS[s.kind], text[s.start:s.end]) for s in disguised_identifiers(text)] == [(kind, part)]


def test_phone_spelled_in_pairs():
    spelled = "plus three three dot one two dot three four dot five six dot seven eight"
    kinds = [s.kind for s in disguised_identifiers(spelled)]
    assert kinds == [s.kind for s in plain_identifiers("+33.12.34.56.78")]
    assert KINDS.index("phone") in kinds


@pytest.mark.parametrize("text", ["", "we met at noon. Then two of us left", "look at the dot on it",
                                  "jo@example.com", "ein zwei drei", "привет, как дела"])
def test_nothing_disguised(text):
    assert disguised_identifiers(text) == []


def test_digest_of_documents(spark, small_dir):
    for r in document_identifiers(spark, small_dir).collect():
        spans = [s.split(":")[0] for s in r.spans.split(",") if s]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [spans.count(k) for k in KINDS]
        assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_odd_rows(spark):
    rows = [(1, None, 0), (2, "", 0), (None, "a@b.c", 0), (3, "1" * 200_000 + " " + "a" * 200_000 + "@", 0),
            (4, "🙂 a@b.c a at b dot com", 0), (4, "🙂 a@b.c a at b dot com", 0)]
    got = sorted(((r.doc_id, [tuple(f) for f in r.found]) for r in find_identifiers(
        spark.createDataFrame(rows, "doc_id int, text string, found int")).collect()), key=str)
    both = (4, [(2, 7, "email", True), (8, 22, "email", False)])
    assert got == [(1, []), (2, []), (3, []), both, both, (None, [(0, 5, "email", True)])]
    assert find_identifiers(spark.createDataFrame([], "doc_id int, text string")).count() == 0
