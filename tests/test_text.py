"""Word splitting and counting against plain Python."""

from __future__ import annotations

import re
import unicodedata
from collections import Counter

from shelfstats import schemas
from shelfstats.operators import words
from shelfstats.sources.text import read_text_files

CAFE_NFD = unicodedata.normalize("NFD", "café")
LINES = ["Café café " + CAFE_NFD, "  double  space\ttab", "", "   ", "nbsp inside word.",
         "line\nbreak\r\nhere", "Ébène, ébène!", "a a a b"]


def brute_tokens(text: str) -> list[str]:
    return [w for w in re.split(r"[ \n\r]+", text) if w]


def lines_frame(spark):
    return spark.createDataFrame([("memo_1.txt", i + 1, v) for i, v in enumerate(LINES)],
                                 schemas.TEXT_LINES)


def test_word_count_matches_python(spark):
    want = Counter(w for line in LINES for w in brute_tokens(line))
    got = {r.word: r.n for r in words.word_count(lines_frame(spark)).collect()}
    assert got == dict(want)
    assert len({"Café", "café", CAFE_NFD} & set(got)) == 3


def test_tokenize_positions(spark):
    got = sorted((r.line_no, r.position, r.word) for r in words.tokenize_lines(lines_frame(spark)).collect())
    want = sorted((i + 1, p + 1, w) for i, line in enumerate(LINES)
                  for p, w in enumerate(brute_tokens(line)))
    assert got == want


def test_top_words_ties_by_code_point(spark):
    got = [(r.rank, r.word, r.n) for r in words.top_words(lines_frame(spark), 3).orderBy("rank").collect()]
    counts = Counter(w for line in LINES for w in brute_tokens(line))
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(want)]


def test_text_files_round_trip(spark, tmp_path):
    values = ["first", "", "tab\there", "two\nlines", "café", "cr\rinside"]
    (tmp_path / "memo_9.txt").write_text("".join(v + "\n" for v in values), encoding="utf-8")
    got = [r.value for r in read_text_files(spark, str(tmp_path)).collect()]
    assert {r.file for r in read_text_files(spark, str(tmp_path)).collect()} == {"memo_9.txt"}
    assert "\n".join(got) == "\n".join(values)


def test_delimited_round_trip(spark, tmp_path):
    from shelfstats.sources.files import read_delimited
    # Made-up sales lines: a quote, outer spaces, a missing count and a bad count.
    (tmp_path / "cons.txt").write_text('Hot_Tea,12\n"Mocha",3\n Latte ,\\N\nTea,12x\n', encoding="utf-8")
    rows = read_delimited(spark, str(tmp_path), "product string, consumer int").collect()
    assert [(r.product, r.consumer) for r in rows] == \
        [("Hot_Tea", 12), ('"Mocha"', 3), (" Latte ", None), ("Tea", None)]


def test_json_and_csv_round_trip(spark, tmp_path):
    from shelfstats.sources.files import read_json_lines, write_csv
    nested = spark.createDataFrame(
        [("Ana", {"city": "Lowmarsh"}, [{"type": "home", "number": "1"}], [])],
        "firstName string, address struct<city: string>, "
        "phoneNumbers array<struct<type: string, number: string>>, children array<string>")
    nested.write.json(str(tmp_path / "json"))
    back = read_json_lines(spark, str(tmp_path / "json"))
    assert back.first().address.city == "Lowmarsh"
    assert back.first().phoneNumbers[0].type == "home"
    flat = spark.createDataFrame([("Hot", 3, None), ("Iced", None, 4)], "brew string, Tea int, Cocoa int")
    write_csv(flat, str(tmp_path / "csv"))
    again = spark.read.option("header", "true").schema(flat.schema).csv(str(tmp_path / "csv"))
    assert sorted(again.collect()) == sorted(flat.collect())


def test_partitioned_text_files_keep_line_order(spark, tmp_path, small_dir):
    from pyspark.sql import functions as F

    from shelfstats.sources import tables
    lines = tables.text_lines(spark, small_dir)
    folder = str(tmp_path / "memos")
    (lines.repartition("file").sortWithinPartitions("file", "line_no")
     .select("file", "value").write.partitionBy("file").option("lineSep", "\n").text(folder))
    back = read_text_files(spark, folder)
    expected = {}
    for r in lines.orderBy("file", "line_no").collect():
        expected.setdefault(r.file, []).append(r.value)
    for name in sorted(expected)[:3]:
        got = [r.value for r in back.where(F.col("file") == name).collect()]
        assert "\n".join(got) == "\n".join(expected[name])


def test_random_text_splits_like_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    pieces = st.sampled_from([" ", "  ", "\n", "\r\n", "\t", " ", "a", "B", "café", CAFE_NFD, "x,", "!"])
    text = st.lists(pieces, max_size=12).map("".join)

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(values=st.lists(text, min_size=1, max_size=6))
    def check(values):
        df = spark.createDataFrame([("memo_r.txt", i + 1, v) for i, v in enumerate(values)],
                                   schemas.TEXT_LINES)
        got = sorted((r.line_no, r.position, r.word) for r in words.tokenize_lines(df).collect())
        want = sorted((i + 1, p + 1, w) for i, v in enumerate(values)
                      for p, w in enumerate(brute_tokens(v)))
        assert got == want

    check()
