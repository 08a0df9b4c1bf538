"""Delivered-line rules against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime
import re

from shelfstats import schemas
from shelfstats.sources import landing

T0 = datetime.datetime(2026, 1, 2, 3, 0, 0)
T1 = datetime.datetime(2026, 1, 9, 3, 0, 0)

# Made-up delivered lines covering the dirty cases.
CONS_LINES = ["\ufeffproduct,consumer\r", "Hot_Tea,12", "Hot_Tea,12", "", "Iced_Tea,\\N",
              "Mocha,12x", "Mocha,1.5", "Mocha,99999999999", "Mocha,-7", ",5", "Mocha5",
              "Mocha,5,6", " Mocha , 5", '"Mocha",5', "\\N,5", "Latte,2147483647",
              "Latte,-2147483648", "Latte,2147483648", "Latte,+5", "Latte,", "\r", "x" * 500]
MENU_LINES = ["product,branch", "Hot_Tea,Branch1", "Hot_Tea,branch1", "Hot_Tea,Branch1 ",
              "Hot_Tea,Branch", ",Branch2", "Hot_Tea,Branch2,Branch3", "Cold_Brew,Branch12\r"]


def expected(kind: str, lines: list[str]):
    valid, bad, skipped = [], [], 0
    header = {"cons": "product,consumer", "menu": "product,branch"}[kind]
    for n, raw in enumerate(lines, start=1):
        line = raw[1:] if raw.startswith("\ufeff") else raw
        line = line[:-1] if line.endswith("\r") else line
        if line == "" or (n == 1 and line == header):
            skipped += 1
            continue
        parts = line.split(",")
        ok = len(parts) == 2 and parts[0] not in ("", "\\N")
        if ok and kind == "cons":
            second = parts[1]
            ok = second == "\\N" or (re.fullmatch(r"-?[0-9]+", second) is not None
                                     and -2**31 <= int(second) < 2**31)
            value = None if not ok or second == "\\N" else int(second)
        elif ok:
            ok = re.fullmatch(r"Branch[0-9]+", parts[1]) is not None
            value = parts[1]
        if ok:
            valid.append((parts[0], value, n))
        else:
            bad.append((n, raw))
    return safe_sorted(valid), safe_sorted(bad), skipped


def safe_sorted(rows):
    """Sort tuples that may hold NULLs next to numbers."""
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.LANDING_LINES)


def test_sales_lines_match_rules(spark):
    rows = [("cons_b_20260101_1.txt", i + 1, v, T0) for i, v in enumerate(CONS_LINES)]
    # A second, later delivery of the same file must not load again.
    rows += [("cons_b_20260101_1.txt", i + 1, v, T1) for i, v in enumerate(CONS_LINES)]
    good, bad = landing.ingest_sales_files(frame(spark, rows))
    want_valid, want_bad, _ = expected("cons", CONS_LINES)
    assert safe_sorted((r.product, r.consumer, r.line_no) for r in good.collect()) == want_valid
    assert safe_sorted((r.line_no, r.value) for r in bad.collect()) == want_bad
    assert {r.source for r in good.collect()} == {"b"}


def test_listing_lines_match_rules(spark):
    rows = [("menu_a_20260101_1.txt", i + 1, v, T0) for i, v in enumerate(MENU_LINES)]
    good, bad = landing.ingest_listing_files(frame(spark, rows))
    want_valid, want_bad, _ = expected("menu", MENU_LINES)
    assert safe_sorted((r.product, r.branch, r.line_no) for r in good.collect()) == want_valid
    assert safe_sorted((r.line_no, r.value) for r in bad.collect()) == want_bad


def test_line_outcomes_add_up(spark):
    from shelfstats.operators.deliveries import landing_line_errors
    rows = [("cons_b_20260101_1.txt", i + 1, v, T0) for i, v in enumerate(CONS_LINES)]
    rows += [("menu_a_20260101_1.txt", i + 1, v, T1) for i, v in enumerate(MENU_LINES)]
    rows += [("notes_x.txt", 1, "", T0), ("notes_x.txt", 2, "a,b", T0)]
    got = {r.file: r for r in landing_line_errors(frame(spark, rows)).collect()}
    for file, lines, kind in (("cons_b_20260101_1.txt", CONS_LINES, "cons"),
                              ("menu_a_20260101_1.txt", MENU_LINES, "menu")):
        v, b, s = expected(kind, lines)
        r = got[file]
        assert (r.kind, r.n_valid, r.n_invalid, r.n_skipped, r.n_lines) == \
            (kind, len(v), len(b), s, len(lines))
    other = got["notes_x.txt"]
    assert (other.kind, other.n_valid, other.n_invalid, other.n_skipped) == ("other", 0, 2, 0)


def test_delimited_rows_keep_header_and_every_delivery(spark):
    rows = [("cons_b_20260101_1.txt", i + 1, v, T0) for i, v in enumerate(CONS_LINES)]
    rows += [("cons_b_20260101_1.txt", i + 1, v, T1) for i, v in enumerate(CONS_LINES)]
    got = landing.delimited_sales_rows(frame(spark, rows)).collect()
    want = []
    for raw in CONS_LINES:
        line = raw[1:] if raw.startswith("\ufeff") else raw
        line = line[:-1] if line.endswith("\r") else line
        if line == "":
            continue
        parts = line.split(",")
        second = parts[1] if len(parts) > 1 else ""
        ok = re.fullmatch(r"-?[0-9]+", second) is not None and -2**31 <= int(second) < 2**31
        want.append((parts[0] or None, int(second) if ok else None))
    def key(r):
        return (str(r[0]), str(r[1]))
    assert sorted([(r.product, r.consumer) for r in got], key=key) == sorted(want * 2, key=key)


def test_late_arrivals_count_overtaking_files(spark):
    day = datetime.timedelta(days=1)
    files = {"cons_a_20260101_1.txt": T0 + 10 * day, "cons_a_20260102_1.txt": T0 + day,
             "cons_a_20260103_1.txt": T0 + 2 * day, "cons_b_20260104_1.txt": T0,
             "menu_a_20260105_1.txt": T0, "odd-name.txt": T0}
    rows = [(f, 1, "x,1", t) for f, t in files.items()]
    from shelfstats.operators.deliveries import late_file_arrivals
    got = {r.file: r.n_overtaken for r in late_file_arrivals(frame(spark, rows)).collect()}
    brute = {}
    parsed = {f: (f.split("_")[0], f.split("_")[1], f.split("_")[2], t)
              for f, t in files.items() if f.count("_") >= 3}
    for f, (k, s, d, t) in parsed.items():
        n = sum(1 for g, (k2, s2, d2, t2) in parsed.items() if (k2, s2) == (k, s) and d2 > d and t2 < t)
        if n:
            brute[f] = n
    assert got == brute == {"cons_a_20260101_1.txt": 2}


def test_duplicate_deliveries_compare_content(spark):
    from shelfstats.operators.deliveries import duplicate_file_deliveries
    later, last = T1, T1 + datetime.timedelta(days=1)
    base = [(1, "a,1"), (2, "b,2")]
    deliveries = {
        "cons_a_20260101_1.txt": [(T0, base), (later, base)],
        "cons_a_20260101_2.txt": [(T0, base), (later, [(1, "a,1"), (2, "b,3")])],
        "cons_a_20260101_3.txt": [(T0, base), (later, base + [(3, "c,3")]), (last, base)],
        "cons_a_20260101_4.txt": [(T0, base + [(3, "c,3")]), (later, base)],
        "cons_a_20260101_5.txt": [(T0, base)],
    }
    rows = [(f, n, v, t) for f, ds in deliveries.items() for t, lines in ds for n, v in lines]
    got = {r.file: (r.n_deliveries, r.same_content, r.first_arrival, r.last_arrival)
           for r in duplicate_file_deliveries(frame(spark, rows)).collect()}
    want = {}
    for f, ds in deliveries.items():
        if len(ds) >= 2:
            first = set(ds[0][1])
            same = all(set(lines) == first for _, lines in ds)
            want[f] = (len(ds), same, min(t for t, _ in ds), max(t for t, _ in ds))
    assert got == want
    assert [f for f, v in got.items() if v[1]] == ["cons_a_20260101_1.txt"]


PIECES = ["Hot_Tea", "Branch", "Branch7", "branch3", ",", ",", "\\N", "-", "12", "2147483648",
          "0", " ", '"', "x", "\r", "\ufeff", "1.5", "product", "consumer"]


def _lines():
    from hypothesis import strategies as st
    line = st.lists(st.sampled_from(PIECES), min_size=0, max_size=6).map("".join)
    return st.lists(line, min_size=1, max_size=12)


def test_random_lines_match_rules(spark):
    from hypothesis import HealthCheck, given, settings

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(cons=_lines(), menu=_lines())
    def check(cons, menu):
        rows = [("cons_c_20260101_1.txt", i + 1, v, T0) for i, v in enumerate(cons)]
        rows += [("menu_c_20260101_1.txt", i + 1, v, T0) for i, v in enumerate(menu)]
        lines = frame(spark, rows)
        sales, bad_sales = landing.ingest_sales_files(lines)
        listings, bad_listings = landing.ingest_listing_files(lines)
        want_sales, want_bad_sales, _ = expected("cons", cons)
        want_listings, want_bad_listings, _ = expected("menu", menu)
        assert safe_sorted((r.product, r.consumer, r.line_no) for r in sales.collect()) == want_sales
        assert safe_sorted((r.line_no, r.value) for r in bad_sales.collect()) == want_bad_sales
        assert safe_sorted((r.product, r.branch, r.line_no) for r in listings.collect()) == want_listings
        assert safe_sorted((r.line_no, r.value) for r in bad_listings.collect()) == want_bad_listings

    check()


def test_random_late_arrivals_match_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from shelfstats.operators.deliveries import late_file_arrivals
    file = st.tuples(st.sampled_from(["cons_a", "cons_b", "menu_a"]),
                     st.integers(1, 6), st.integers(0, 3), st.integers(0, 12))

    overtaken = []

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(files=st.lists(file, min_size=1, max_size=14))
    def check(files):
        arrivals = {}
        for n, (prefix, date, seq, hours) in enumerate(files):
            name = f"{prefix}_2026010{date}_{seq}.txt"
            # Arrival is independent of the file's date, so files overtake.
            t = T0 + datetime.timedelta(hours=6 * hours)
            arrivals[name] = min(arrivals.get(name, t), t)
        rows = [(f, 1, "x,1", t) for f, t in arrivals.items()]
        got = {r.file: r.n_overtaken for r in late_file_arrivals(frame(spark, rows)).collect()}
        key = {f: (f.split("_")[0], f.split("_")[1], f.split("_")[2]) for f in arrivals}
        want = {}
        for f, t in arrivals.items():
            n = sum(1 for g, u in arrivals.items()
                    if key[g][:2] == key[f][:2] and key[g][2] > key[f][2] and u < t)
            if n:
                want[f] = n
        assert got == want
        overtaken.append(bool(want))

    check()
    assert any(overtaken)
