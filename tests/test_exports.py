"""Exports and loads that must keep every value, and repeated deliveries."""

from __future__ import annotations

import datetime

import pytest
from pyspark.errors import AnalysisException

from helpers import bag
from shelfstats import schemas
from shelfstats.plans import ingest, reports
from shelfstats.plans.catalog import stored

# Made-up names that are awkward in CSV files.
NAMES = ["", None, " Mocha_Mint ", "a,b", 'say "hi"', "back\\slash\\", '\\"', "two\nlines", "cr\rinside", "crlf\r\n",
         "\\N", "null", "#note", '"', '""', "mocha", "MOCHA", "\t"]


def _tables(spark, folder, **rows):
    for name, data in rows.items():
        spark.createDataFrame(data, schemas.BY_TABLE[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_menu_export_keeps_every_value(spark, tmp_path):
    listings = [("a", n, b) for n in NAMES for b in ("Branch1", "", None)] + [("01", "x", "B"), ("A", "x", "B")]
    folder = _tables(spark, tmp_path, listings=listings, consumption=[("a", n, 2) for n in NAMES] * 2)
    found = reports.export_menu_csv(spark, folder, f"{folder}/csv")
    assert bag(found.collect()) == bag(
        (s, b, p, 4 if s == "a" and p is not None else None) for s, p, b in listings)
    with pytest.raises(AnalysisException):
        reports.export_menu_csv(spark, folder, f"{folder}/csv")


def test_sales_folder(spark, tmp_path):
    (tmp_path / "one.txt").write_bytes("product,consumer\nA_B,5\r\n\n,7\n\\N,8\n x ,-1,z\nq\rr,+3\n".encode())
    (tmp_path / "two.txt").write_bytes("\ufeffA_B,5\n\"a\",99999999999\nalone\n".encode())
    found = ingest.load_sales_folder(spark, str(tmp_path))
    assert bag(found.collect()) == bag([
        ("product", None), ("A_B", 5), (None, 7), (None, 8), (" x ", -1), ("q\rr", None),
        ("A_B", 5), ('"a"', None), ("alone", None)])


def test_deliveries_applied_twice_add_nothing(spark, tmp_path):
    day = datetime.datetime(2026, 1, 2)
    lines = [("menu_a_20260101_1.txt", 1, "Mocha_Mint,Branch2", day), ("menu_a_20260101_1.txt", 2, "bad", day),
             ("cons_a_20260101_1.txt", 1, "Mocha_Mint,5", day)]
    folder = _tables(spark, tmp_path, landing_lines=lines, listings=[("a", "Mocha_Mint", "Branch1")],
                     consumption=[("a", "Mocha_Mint", 10)])
    for _ in range(2):
        found = ingest.apply_deliveries(spark, folder, "twice_listings", "twice_sales")
        assert bag(found.collect()) == [("Branch1", 0, 10, 15), ("Branch2", 1, None, 15)]
        assert stored(spark, "twice_listings").count() == stored(spark, "twice_sales").count() == 2
        assert stored(spark, "twice_listings_quarantine").count() == 1
