"""Finding secrets, and the weaker signs of one that only count together.

A long value after ``password =``, an access key or a long hexadecimal number is
a secret on its own.  Much else is too common to report: a short password, a
user name, a host.  But a login needs several of these, so they are reported
where parts of different roles stand close together.  Each weak candidate's
neighbourhood, bounded by its paragraph, is an interval; it is joined with the
intervals of the parts that would complete it by counting starts and ends, so
that no pairs are formed however many there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.sources.tables import read_table

#: Characters between the parts of one login, at most.
REACH = 400

_IS = r"""["']?\x20*[:=]\x20*["']?"""
_FREE = r"(?<![A-Za-z0-9_])"
_ASSIGNED = re.compile(rf"(password|passwd|secret|token|api_?key){_IS}([A-Za-z0-9+/_.=-]+)", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_VALUE = 12

_SECRET = re.compile(rf"{_FREE}(?:[a-z]+_)*(?:password|passwd|passphrase|pass|pwd|secret|token|api_?key"
                     rf"|(?:secret|private)_(?:access_)?key){_IS}[^\s\"',;<>]{{4,}}", re.A | re.I)
#: A secret key on its own, such as those that belong to access keys.
_BARE = re.compile(r"(?<![A-Za-z0-9+/=])(?=[a-z0-9+/]*[A-Z])(?=[A-Z0-9+/]*[a-z])(?=[A-Za-z+/]*[0-9])"
                   r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])")
_IDENTIFIER = re.compile(rf"{_FREE}(?:[a-z]+_)*(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id"
                         rf"|access_key(?:_id)?){_IS}[^\s\"',;<>]{{3,}}", re.A | re.I)
_ENDPOINT = re.compile(rf"{_FREE}(?:[a-z]+_)*(?:host(?:_?name)?|server|endpoint|url|database){_IS}[^\s\"',;<>]{{3,}}"
                       r"|\b(?:jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s?ftp|ssh)://[^\s\"'<>@]+(?=[\s\"'<>]|\Z)",
                       re.A | re.I)
#: A login inside an address: ``scheme://identifier:secret@endpoint``.
_LOGIN = re.compile(r"://([^\s/:@]{1,200}):([^\s/@]{1,200})@([^\s/?#\"'<>]{1,200})")
#: Words of which each pattern needs one; looking for them first is far quicker.
_WORDS = {_ASSIGNED: ("pass", "secret", "token", "api"), _SECRET: ("pass", "pwd", "secret", "token", "api", "private"),
          _IDENTIFIER: ("user", "login", "account", "client", "access"),
          _ENDPOINT: ("host", "server", "endpoint", "url", "database", "://"), _LOGIN: ("://",)}
_PARAGRAPH = re.compile(r"\n[^\S\n]*\n")

#: Secrets that count on their own, and the roles of parts that count together.
PLAIN = ("assign", "access", "hex")
ROLES = ("identifier", "secret", "endpoint")
KINDS = PLAIN + ROLES
_COMPLETED_BY = {"identifier": ("secret",), "endpoint": ("secret",), "secret": ("identifier", "endpoint")}


def _spans(found: Iterable[re.Match], group: int = 0) -> np.ndarray:
    """Starts and ends of matches, as two rows."""
    return np.fromiter((at for m in found for at in m.span(group)), dtype=np.int64).reshape(-1, 2).T


def _matches(pattern: re.Pattern, text: str, lowered: str) -> Iterable[re.Match]:
    return pattern.finditer(text) if any(word in lowered for word in _WORDS[pattern]) else ()


def plain_secrets(text: str) -> dict[str, np.ndarray]:
    """The spans of each kind that counts on its own; leftmost and without overlaps within a kind."""
    assigned = _matches(_ASSIGNED, text, text.lower())
    return {"assign": _spans(m for m in assigned if m.end(2) - m.start(2) >= LEAST_VALUE),
            "access": _spans(_ACCESS.finditer(text)), "hex": _spans(_HEX.finditer(text))}


def weak_candidates(text: str) -> dict[str, np.ndarray]:
    """The spans of each role that count only with others; they may overlap."""
    lowered = text.lower()
    logins = list(_matches(_LOGIN, text, lowered))
    found = {"identifier": [_spans(_matches(_IDENTIFIER, text, lowered)), _spans(logins, 1)],
             "secret": [_spans(_matches(_SECRET, text, lowered)), _spans(_BARE.finditer(text)), _spans(logins, 2)],
             "endpoint": [_spans(_matches(_ENDPOINT, text, lowered)), _spans(logins, 3)]}
    return {role: np.hstack(parts) for role, parts in found.items()}


def meeting(spans: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """How many spans overlap each interval from ``low`` to ``high``.

    Those are the spans that start before its end, less those that end before its start.
    """
    return np.searchsorted(np.sort(spans[0]), high, "left") - np.searchsorted(np.sort(spans[1]), low, "right")


def linked_parts(text: str, plain: dict[str, np.ndarray], reach: int = REACH) -> dict[str, np.ndarray]:
    """Weak candidates with a part that completes them in reach and in the same paragraph.

    A part that overlaps the candidate doesn't complete it, and a candidate
    that overlaps a plain secret of its own role is not reported again.
    """
    weak = weak_candidates(text)
    if not any(spans.size for spans in weak.values()):
        return weak
    known = {"identifier": plain["access"], "secret": np.hstack([plain["assign"], plain["hex"]]),
             "endpoint": np.empty((2, 0), np.int64)}
    every = {role: np.hstack([known[role], weak[role]]) for role in ROLES}
    breaks = _spans(_PARAGRAPH.finditer(text))
    begins, ends = np.append(0, breaks[1]), np.append(breaks[0], len(text))
    kept = {}
    for role, spans in weak.items():
        spans = spans[:, meeting(known[role], *spans) == 0]
        low = np.maximum(spans[0] - reach, begins[np.searchsorted(begins, spans[0], "right") - 1])
        high = np.minimum(spans[1] + reach, ends[np.searchsorted(ends, spans[1], "left")])
        near = sum(meeting(every[other], low, high) - meeting(every[other], *spans) for other in _COMPLETED_BY[role])
        kept[role] = np.unique(spans[:, near > 0], axis=1)
    return kept


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id, found`` for each row, ``found`` an array of ``start, end, kind``.

    Positions count code points from 0, the end excluded; spans stand by start,
    then in the order of :data:`KINDS`.  Kinds of :data:`PLAIN` are secrets on
    their own, those of :data:`ROLES` parts of a login found together.  A null or
    empty text has none.  Long texts are searched whole, with 16 bytes a match.
    Every row gives one row, so repeated ones repeat and an empty table stays
    empty; other columns are ignored.
    """
    names = pa.array(KINDS)

    def of_text(value: str) -> np.ndarray:
        plain = plain_secrets(value)
        found = plain | linked_parts(value, plain)
        spans = np.vstack([np.hstack([found[kind] for kind in KINDS]),
                           np.repeat(np.arange(len(KINDS)), [found[kind].shape[1] for kind in KINDS])])
        return spans[:, np.lexsort((spans[1], spans[2], spans[0]))]

    def of_batches(batches):
        for batch in batches:
            spans = [of_text(value.as_py() or "") for value in batch["text"]]
            start, end, kind = np.hstack([np.empty((3, 0), np.int64), *spans])
            places = np.cumsum([0, *(s.shape[1] for s in spans)], dtype=np.int32)
            one = pa.StructArray.from_arrays([pa.array(start), pa.array(end), names.take(pa.array(kind))],
                                             names=["start", "end", "kind"])
            yield pa.RecordBatch.from_arrays([batch["id"], pa.ListArray.from_arrays(places, one)],
                                             names=["id", "found"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(of_batches, f"id {kind}, found array<struct<start:long,end:long,kind:string>>") \
        .withColumnRenamed("id", doc_id)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of each document's plain secrets, and the places of all found.

    The counts and ``base_sha256`` cover secrets that count on their own,
    ``spans`` the linked parts too.
    """
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    plain = F.filter("found", lambda s: s.kind.isin(*PLAIN))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind):
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, PLAIN), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
