"""Stored tables: partitions, views, properties, deletes and partition reloads."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from shelfstats import schemas
from shelfstats.plans import catalog
from shelfstats.workspace import fresh_dir, fresh_name

ROWS = [("B8", "Hot_Tea"), ("B8", "Hot_Tea"), ("B8", "Velvet_Hazel"), ("B8", None),
        ("B8", "a/b=c"), ("B8", "Crème Brûlée")]


@pytest.fixture()
def overlap(spark):
    df = spark.createDataFrame(ROWS, "branch string, product string")
    name = fresh_name("overlap")
    catalog.write_partitioned(df, name, ["product"], fresh_dir(spark, name))
    return name


def test_partitions_are_listed_and_escaped(spark, overlap):
    parts = sorted(r[0] for r in catalog.list_partitions(spark, overlap).collect())
    assert parts == sorted(["product=Hot_Tea", "product=Velvet_Hazel",
                            "product=__HIVE_DEFAULT_PARTITION__", "product=a%2Fb%3Dc",
                            "product=Crème Brûlée"])
    assert spark.table(overlap).columns == ["branch", "product"]


def test_delete_keeps_nulls_properties_and_drops_empty_partition(spark, overlap):
    catalog.set_table_properties(spark, overlap, {"Comment": "this is a comment",
                                                 "note": "This is a note"})
    before = spark.table(overlap).count()
    after = catalog.delete_rows(spark, overlap, "product", "Velvet_Hazel")
    assert sorted(map(str, (r.product for r in after.collect()))) == \
        sorted(map(str, [p for _, p in ROWS if p != "Velvet_Hazel"]))
    assert after.count() + 1 == before
    props = {r.key: r.value for r in catalog.table_properties(spark, overlap).collect()}
    assert props["Comment"] == "this is a comment" and props["note"] == "This is a note"
    parts = [r[0] for r in catalog.list_partitions(spark, overlap).collect()]
    assert "product=Velvet_Hazel" not in parts and len(parts) == 4


def test_view_is_replaced(spark):
    view = fresh_name("common")
    catalog.publish_view(spark.createDataFrame([("x",)], "product string"), view)
    again = catalog.publish_view(spark.createDataFrame([("y",), ("z",)], "product string"), view)
    assert sorted(r[0] for r in again.collect()) == ["y", "z"]


def test_replace_partition_is_idempotent(spark):
    sales = spark.createDataFrame([("a", "P", 1), ("b", "Q", 2), ("b", "Q", 2), ("c", None, None)],
                                  schemas.CONSUMPTION)
    name = fresh_name("sales")
    catalog.write_partitioned(sales, name, ["source"], fresh_dir(spark, name))
    fresh = spark.createDataFrame([("R", 5)], "product string, consumer int")
    for _ in range(2):
        out = catalog.replace_partition(spark, name, "source", "b", fresh)
    got = sorted((r.source, str(r.product), str(r.consumer))
                 for r in out.select("source", "product", "consumer").collect())
    assert got == [("a", "P", "1"), ("b", "R", "5"), ("c", "None", "None")]


def test_delimited_table_appends_and_doubles(spark):
    db = fresh_name("shop")
    catalog.create_database(spark, db, fresh_dir(spark, db))
    name = f"{db}.consc"
    catalog.create_delimited_table(spark, name, "product STRING, consumer INT",
                                   path=fresh_dir(spark, "consc"))
    rows = spark.createDataFrame([(" Hot_Tea ", 1), ("Iced", None), ('"Q"', -3)],
                                 "product string, consumer int")
    catalog.append_rows(rows, name)
    catalog.append_rows(rows, name)
    got = sorted((r.product, str(r.consumer)) for r in spark.table(name).collect())
    assert got == sorted([(" Hot_Tea ", "1"), ("Iced", "None"), ('"Q"', "-3")] * 2)
    assert [r.tableName for r in catalog.list_tables(spark, db).collect()] == ["consc"]


def test_csv_export_refuses_existing_folder(spark):
    path = fresh_dir(spark, "csv")
    df = spark.createDataFrame([("a", 1)], "brew string, n int")
    df.write.mode("errorifexists").option("header", "true").csv(path)
    with pytest.raises(AnalysisException):
        df.write.mode("errorifexists").option("header", "true").csv(path)


def test_awkward_names_and_values_are_quoted(spark):
    from shelfstats.workspace import quote_ident, sql_literal
    assert quote_ident("db.my`table") == "`db`.`my``table`"
    assert sql_literal("it's a \\ path") == "'it\\'s a \\\\ path'"
    # Valid in the catalog, but SQL text needs it quoted: it starts with a digit.
    name = fresh_name("1st")
    df = spark.createDataFrame([("B1", "it's"), ("B1", "a\\b")], "branch string, product string")
    catalog.write_partitioned(df, name, ["product"], fresh_dir(spark, name))
    catalog.set_table_properties(spark, name, {"Comment": "it's \\ here", "note": 'say "hi"'})
    props = {r.key: r.value for r in catalog.table_properties(spark, name).collect()}
    assert props["Comment"] == "it's \\ here" and props["note"] == 'say "hi"'
    left = catalog.delete_rows(spark, name, "product", "it's")
    assert [r.product for r in left.collect()] == ["a\\b"]
    fresh = spark.createDataFrame([("B2",)], "branch string")
    out = catalog.replace_partition(spark, name, "product", "a\\b", fresh)
    assert [(r.branch, r.product) for r in out.collect()] == [("B2", "a\\b")]
