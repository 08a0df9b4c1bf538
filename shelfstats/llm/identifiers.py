"""Finding personal identifiers, also disguised ones, at their place in the text.

Plain identifiers (email and IP addresses, card and phone numbers) are found by
patterns and checks.  For disguised ones a chain of transducers rewrites the
text: look-alike letters become the letters they imitate, digits spelled out
become digits, and ``(at)`` and ``dot`` become marks.  Each rewritten character
remembers the characters it came from, so what is found there is reported as a
span of the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfstats.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

#: Cyrillic and Greek letters that look like Latin ones, each above its double.
LOOK_ALIKES = ("аеорсухіјѕԁһҮАВЕКМНОРСТХІЈЅαονΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
               "aeopcyxijsdhYABEKMHOPCTXIJSaovABEZHIKMNOPTYX")
#: Digits in English, German, French and Spanish, from zero to nine.
DIGIT_WORDS = ("zero|oh|null|zéro|cero", "one|eins|un|uno", "two|zwei|deux|dos", "three|drei|trois|tres",
               "four|vier|quatre|cuatro", "five|fünf|cinq|cinco", "six|sechs|seis", "seven|sieben|sept|siete",
               "eight|acht|huit|ocho", "nine|neun|neuf|nueve")

#: How a host must end for a plain "at" and "dot" to count as an address.
ENDINGS = ("com", "net", "org", "edu", "gov", "info", "io", "eu", "de", "fr", "es", "uk", "at", "ch")

_WIDE = {0xFF01 + i: 0x21 + i for i in range(94)}
_LATIN = _WIDE | {ord(a): b for a, b in zip(*LOOK_ALIKES, strict=True)}
_FOREIGN = re.compile(f"[{LOOK_ALIKES[0]}！-～]")
_VALUE = {word: str(i) for i, words in enumerate(DIGIT_WORDS) for word in words.split("|")}
_ANY_DIGIT = "|".join(sorted(_VALUE, key=len, reverse=True))
_SPELLED = re.compile(rf"(?i)(?:\bplus )?\b(?:{_ANY_DIGIT})(?:[ ,-]+(?:dot )?(?:{_ANY_DIGIT})\b){{2,}}")
_SPELLED_PART = re.compile(rf"(?i)plus|dot|{_ANY_DIGIT}|[ ,-]+")
_TRIGGERS = (" dot ", *(f"{word}{gap}{close}" for word in ("at", "dot") for gap in ("", " ") for close in "])}>"))
_MARKS = re.compile(r"(?i)\s?[\[({<]\s?(?:(at)|dot)\s?[\])}>]\s?"
                    rf"|(?<=\w) (at) (?=[\w-]+(?: dot [\w-]+)*? dot (?:{'|'.join(ENDINGS)})\b)"
                    r"|(?<=\w) dot (?=\w)")


class Span(NamedTuple):
    start: int
    end: int
    kind: int


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, (done := domain.end())
        at = text.find("@", domain.end() if domain else at + 1)


def plain_identifiers(text: str) -> list[Span]:
    """Identifiers in their usual form; leftmost and without overlaps within a kind."""
    found = [Span(*s, 0) for s in _emails(text)]
    if _DIGIT.search(text):
        found += [Span(*m.span(), 1) for m in _IP.finditer(text)
                  if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append(Span(*m.span(), 2))
        if "+" in text:
            found += [Span(*m.span(), 3) for m in _PHONE.finditer(text)
                      if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s.start, s.kind, s.end))


class Traced:
    """A rewritten text that knows from which source characters each of its own came."""

    def __init__(self, text: str):
        self.text = self.source = text
        self.spans: list[tuple[int, int]] | None = None

    def rewrite(self, pattern: re.Pattern, to: Callable[[re.Match], str]) -> None:
        """Replace every match; each new character stands for the whole match."""
        parts, spans, done = [], [], 0
        old = self.spans or [(i, i + 1) for i in range(len(self.text))]
        for m in pattern.finditer(self.text):
            new = to(m)
            parts += [self.text[done:m.start()], new]
            spans += old[done:m.start()]
            spans += [(old[m.start()][0], old[m.end() - 1][1])] * len(new)
            done = m.end()
        if done:
            self.text, self.spans = "".join([*parts, self.text[done:]]), spans + old[done:]

    def origin(self, start: int, end: int) -> tuple[int, int]:
        return (self.spans[start][0], self.spans[end - 1][1]) if self.spans else (start, end)


def _digit(part: re.Match) -> str:
    word = part[0].lower()
    return {"plus": "+", "dot": "."}.get(word) or _VALUE.get(word, "")


def _has_spelled_number(lowered: str) -> bool:
    """Whether three words in a row, not counting "dot", are digits; far quicker than the pattern itself."""
    words = lowered.replace("-", " ").replace(",", " ").replace(" dot ", " ").split()
    return not _VALUE.keys().isdisjoint(words) \
        and b"\1\1\1" in bytes(map(_VALUE.__contains__, words))


def disguised_identifiers(text: str) -> list[Span]:
    """Identifiers that appear only once look-alikes, spelled digits and marks are rewritten."""
    traced = Traced(text)
    if not text.isascii() and _FOREIGN.search(text):
        traced.text = text.translate(_LATIN)
    lowered = traced.text.lower()
    if _has_spelled_number(lowered):
        traced.rewrite(_SPELLED, lambda m: _SPELLED_PART.sub(_digit, m[0]))
    if any(t in lowered for t in _TRIGGERS):
        traced.rewrite(_MARKS, lambda m: "@" if m[1] or m[2] else ".")
    if traced.text is text:
        return []
    found = []
    for span in plain_identifiers(traced.text):
        start, end = traced.origin(span.start, span.end)
        if text[start:end] != traced.text[span.start:span.end]:
            found.append(Span(start, end, span.kind))
    return found


def find_identifiers(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``doc_id, found`` for each row, ``found`` an array of ``kind, start, end, plain``.

    Positions count code points from 0, the end excluded.  ``plain`` tells
    identifiers in their usual form from disguised ones; a disguised one that
    overlaps a plain one of its kind is left out.  A null text has none.
    """
    one = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("plain", pa.bool_())])

    def of_text(text: str | None) -> list[dict]:
        plain = plain_identifiers(text or "")
        more = [s for s in disguised_identifiers(text or "")
                if not any(s.kind == p.kind and s.start < p.end and p.start < s.end for p in plain)]
        every = sorted([(s, True) for s in plain] + [(s, False) for s in more], key=lambda x: (x[0].start, x[0].kind))
        return [{"start": s.start, "end": s.end, "kind": KINDS[s.kind], "plain": is_plain} for s, is_plain in every]

    def of_batches(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([of_text(t.as_py()) for t in batch["text"]], pa.list_(one))],
                names=["id", "found"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(
        of_batches, f"id {kind}, found array<struct<start:long,end:long,kind:string,plain:boolean>>") \
        .withColumnRenamed("id", doc_id)


def document_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of plain identifiers in each document, and the places of all found.

    The counts and ``base_sha256`` cover identifiers in their usual form,
    ``spans`` the disguised ones too.
    """
    found = find_identifiers(read_table(spark, tables_dir, "documents"))
    plain = F.filter("found", lambda s: s.plain)

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind):
        return F.size(F.filter(plain, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))
