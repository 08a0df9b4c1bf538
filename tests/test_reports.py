"""Jobs that store what they compute, run on the smallest tables."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from helpers import bag, duck
from shelfstats.operators import assortment, mix
from shelfstats.plans import catalog, ingest, jobs, reports
from shelfstats.sources import landing, tables
from shelfstats.workspace import fresh_dir


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def test_product_mix_report_outputs_agree(spark, small_dir):
    report = reports.product_mix_report(spark, small_dir)
    total = report.totals.agg(F.sum("consumers")).first()[0]
    assert report.brews.agg(F.sum("consumers")).first()[0] == total
    assert report.flavors.agg(F.sum("consumers")).first()[0] == total
    assert bag(report.totals.collect()) == duck(small_dir, mix.BREW_FLAVOR_TOTALS_SQL)
    header = open(glob.glob(os.path.join(_local(report.csv_path), "part-*.csv"))[0]).readline()
    assert header.startswith("brew,")
    cells = report.matrix.count()
    assert cells == report.totals.select("brew").distinct().count()


def test_assortment_report_sums_agree(spark, small_dir):
    report = reports.assortment_report(spark, small_dir)
    breadth = report.breadth.agg(F.sum("n_products")).first()[0]
    assert breadth == report.reach.agg(F.sum("n_branches")).first()[0]
    assert bag(report.breadth.collect()) == duck(small_dir, assortment.BRANCH_BREADTH_SQL)
    assert glob.glob(os.path.join(_local(report.csv_path), "part-*.csv"))


def test_overlap_publish_partitions_and_view(spark, small_dir):
    out = reports.overlap_publish(spark, small_dir)
    products = out.rows.select("product").distinct().count()
    assert out.partitions.count() == products
    assert bag(spark.sql(f"SELECT * FROM `{out.view}`").collect()) == \
        bag(jobs.common_products(spark, small_dir).collect())
    assert out.rows.columns == ["branch", "product"]


def test_table_maintenance_keeps_properties(spark, small_dir):
    out = reports.table_maintenance(spark, small_dir)
    props = {r.key: r.value for r in out.properties.collect()}
    assert props["Comment"] == "this is a comment" and props["note"] == "This is a note"
    assert out.rows.where(F.col("product") == "Velvet_Hazel").count() == 0
    before = jobs.branch_overlap(spark, small_dir).count()
    removed = jobs.branch_overlap(spark, small_dir).where(F.col("product") == "Velvet_Hazel").count()
    assert out.rows.count() + removed == before


def test_ingest_accounts_for_every_line(spark, small_dir):
    rows = ingest.ingest_consumption_files(spark, small_dir)
    errors = jobs.landing_line_errors(spark, small_dir).where("kind = 'cons'")
    counts = errors.agg(F.sum("n_valid"), F.sum("n_invalid"), F.sum("n_skipped"), F.sum("n_lines")).first()
    assert rows.count() == counts[0]
    assert counts[0] + counts[1] + counts[2] == counts[3]


def test_ingest_twice_loads_each_file_once(spark, small_dir):
    name, quarantine = "sales_once", "sales_once_quarantine"
    lines = tables.landing_lines(spark, small_dir)
    first = ingest.load_delivered_files(spark, lines, "cons", name, quarantine,
                                        fresh_dir(spark, name), fresh_dir(spark, quarantine)).count()
    again = ingest.load_delivered_files(spark, lines, "cons", name, quarantine).count()
    assert first == again > 0


def test_reload_source_partition_is_idempotent(spark, small_dir):
    once = ingest.reload_source_partition(spark, small_dir, table="sales_reload")
    first = bag(once.collect())
    twice = bag(ingest.reload_source_partition(spark, small_dir, table="sales_reload").collect())
    assert first == twice
    others = tables.consumption(spark, small_dir).where("source <> 'b'")
    assert once.where("source <> 'b'").count() == others.count()


def test_delimited_table_doubles_on_reload(spark, small_dir):
    loaded = ingest.load_delimited_table(spark, small_dir, database="shop_twice")
    n = loaded.count()
    catalog.append_rows(landing.delimited_sales_rows(tables.landing_lines(spark, small_dir)),
                        "shop_twice.consc")
    assert spark.table("shop_twice.consc").count() == 2 * n
    assert [r.tableName for r in catalog.list_tables(spark, "shop_twice").collect()] == ["consc"]


def test_member_schema_types(spark, small_dir):
    paths = {r.path: r.type for r in ingest.member_schema(spark, small_dir).collect()}
    assert paths["address"] == "struct" and paths["address.city"] == "string"
    assert paths["phoneNumbers"] == "array<struct>" and paths["phoneNumbers[].type"] == "string"
    assert paths["isAlive"] == "boolean" and paths["children"] == "array<string>"
    assert paths["age"] in ("bigint", "string")


def test_metrics_report_is_stored(spark, small_dir):
    stored = reports.branch_metrics_report(spark, small_dir)
    assert bag(stored.collect()) == bag(jobs.branch_metrics(spark, small_dir).collect())


def test_matrix_cells_equal_long_totals(spark, small_dir, tmp_path):
    report = reports.product_mix_report(spark, small_dir)
    long = {(r.brew, r.flavor): r.consumers for r in report.totals.collect()}
    flavors = sorted({f for _, f in long if f is not None}) + [None] * any(f is None for _, f in long)
    report.matrix.write.parquet(str(tmp_path / "matrix"))
    rows = spark.read.parquet(str(tmp_path / "matrix")).collect()
    assert {(r[0], f): v for r in rows for f, v in zip(flavors, r[1:], strict=True) if v is not None} \
        == {k: v for k, v in long.items() if v is not None}


def test_matrix_keeps_like_named_flavors_apart(spark, tmp_path):
    flavors = ["Caramel", "caramel", None, "", "null", "Brew"]
    rows = [("Tall", f, 10 ** i) for i, f in enumerate(flavors)]
    matrix = mix.brew_flavor_matrix(spark.createDataFrame(rows, "brew string, flavor string, consumers long"))
    matrix.write.parquet(str(tmp_path / "matrix"))
    row = spark.read.parquet(str(tmp_path / "matrix")).first().asDict()
    assert row == {"brew": "Tall", "empty": 1000, "Brew_2": 100000, "Caramel": 1, "caramel_2": 10,
                   "null": 10000, "null_2": 100}


def test_member_schema_matches_python_inference(spark, small_dir):
    import json

    import duckdb

    def kind(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "boolean"
        if isinstance(v, int):
            return "bigint"
        if isinstance(v, float):
            return "double"
        if isinstance(v, str):
            return "string"
        if isinstance(v, dict):
            return "struct"
        return "array"

    def widen(a, b):
        if a is None or a == b:
            return b if a is None else a
        if b is None:
            return a
        if {a, b} == {"bigint", "double"}:
            return "double"
        return "string"

    seen: dict = {}
    elements: dict = {}

    def walk(obj, prefix):
        for k, v in obj.items():
            path = prefix + k
            seen[path] = widen(seen.get(path), kind(v)) if path in seen else kind(v)
            if isinstance(v, dict):
                walk(v, path + ".")
            elif isinstance(v, list):
                for item in v:
                    elements[path] = widen(elements.get(path), kind(item))
                    if isinstance(item, dict):
                        walk(item, path + "[].")
    docs = duckdb.sql(f"SELECT doc FROM '{small_dir}/member_docs.parquet'").fetchall()
    for (doc,) in docs:
        try:
            obj = json.loads(doc)
        except ValueError:
            continue
        if isinstance(obj, dict):
            walk(obj, "")
    want = {}
    for path, t in seen.items():
        if t == "array":
            t = f"array<{elements.get(path) or 'string'}>"
        want[path] = t or "string"
    got = {r.path: r.type for r in ingest.member_schema(spark, small_dir).collect()}
    assert got == want


def test_command_line_runs_a_job(spark, small_dir, tmp_path, capsys):
    from shelfstats.__main__ import available_jobs, main
    assert {"branch_metrics", "product_mix_report", "ingest_member_json"} <= set(available_jobs())
    assert main(["top_products", small_dir, "--out", str(tmp_path / "top")]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    assert main(["store_overlap", small_dir, "--show", "2"]) == 0
    assert "product" in capsys.readouterr().out


def test_member_ingest_stores_quarantine(spark, small_dir):
    from shelfstats.sources import members
    flat = ingest.ingest_member_json(spark, small_dir, table="members_flat", quarantine="members_bad")
    assert bag(spark.table("members_bad").collect()) == duck(small_dir, members.MEMBER_QUARANTINE_SQL)
    assert flat.count() + spark.table("members_bad").count() == duck(
        small_dir, "SELECT COUNT(*) FROM member_docs WHERE doc <> ''")[0][0]


def test_ingest_completes_after_a_stop_between_its_writes(spark, small_dir):
    from shelfstats.sources import tables
    lines = tables.landing_lines(spark, small_dir)
    ingest.load_delivered_files(spark, lines, "cons", "whole_load", "whole_bad")
    spark.table("whole_load").write.partitionBy("source").saveAsTable("half_load")
    for _ in range(2):
        ingest.load_delivered_files(spark, lines, "cons", "half_load", "half_bad")
    for whole, half in (("whole_load", "half_load"), ("whole_bad", "half_bad")):
        columns = spark.table(whole).columns
        assert bag(spark.table(half).select(columns).collect()) == bag(spark.table(whole).collect())


def test_stored_overlap_keeps_an_empty_product_name(spark, tmp_path):
    rows = [("a", "", "Branch1"), ("a", "", "Branch8"), ("a", None, "Branch1"), ("a", None, "Branch8"),
            ("a", "Amber_Cocoa", "Branch1"), ("a", "Amber_Cocoa", "Branch8")]
    spark.createDataFrame(rows, "source string, product string, branch string") \
        .write.parquet(str(tmp_path / "listings.parquet"))
    expected = [("Branch8", ""), ("Branch8", "Amber_Cocoa")]
    assert bag(reports.overlap_table(spark, str(tmp_path)).collect()) == expected
    assert bag(reports.maintained_overlap(spark, str(tmp_path)).collect()) == expected
    assert bag(reports.overlap_partitions(spark, str(tmp_path)).collect()) == \
        [("product=",), ("product=Amber_Cocoa",)]
