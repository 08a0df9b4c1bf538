"""Streaming totals and the incremental load: the final state equals the
batch answer, and a stop and restart in between changes nothing."""

from __future__ import annotations

import datetime

from helpers import bag
from shelfstats import schemas
from shelfstats.operators import assortment, mix, words
from shelfstats.sources import landing, tables
from shelfstats.streaming import changelog, incremental, totals
from shelfstats.workspace import fresh_dir


def run_twice(spark, df, split, schema, build, keys, values):
    root = fresh_dir(spark, "stream")
    for part in (df.where(split), df.where(~split | split.isNull())):
        part.repartition(3).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        changelog.start(build(stream), f"{root}/log", f"{root}/cp").awaitTermination()
    return changelog.current_state(spark, f"{root}/log", keys, values)


def test_product_totals_stream(spark, small_dir):
    from pyspark.sql import functions as F
    sales = tables.consumption(spark, small_dir)
    got = run_twice(spark, sales, F.col("source") <= "c", schemas.CONSUMPTION,
                    totals.product_totals, ["product"], ["consumers"])
    assert bag(got.collect()) == bag(mix.product_totals(sales, dedupe=False).collect())


def test_branch_breadth_stream(spark, small_dir):
    from pyspark.sql import functions as F
    menu = tables.listings(spark, small_dir)
    got = run_twice(spark, menu, F.col("source") <= "c", schemas.LISTINGS,
                    totals.branch_breadth, ["branch"], ["n_products"])
    assert bag(got.collect()) == bag(assortment.branch_breadth(menu).collect())


def test_word_count_stream(spark, small_dir):
    from pyspark.sql import functions as F
    lines = tables.text_lines(spark, small_dir)
    got = run_twice(spark, lines, F.col("line_no") <= 5, schemas.TEXT_LINES,
                    totals.word_counts, ["word"], ["n"])
    assert bag(got.collect()) == bag(words.word_count(lines).collect())


def test_incremental_load_skips_late_redelivery(spark):
    t0 = datetime.datetime(2026, 1, 2)
    late = t0 + datetime.timedelta(days=9)
    rows = [("menu_a_20260101_1.txt", 1, "Hot_Tea,Branch1", t0),
            ("menu_a_20260101_1.txt", 2, "bad line", t0),
            ("cons_a_20260101_1.txt", 1, "Hot_Tea,5", t0),
            ("cons_b_20260105_1.txt", 1, "Iced_Tea,\\N", t0 + datetime.timedelta(days=3))]
    redelivered = [("cons_a_20260101_1.txt", 1, "Hot_Tea,5", late),
                   ("menu_a_20260101_1.txt", 1, "Hot_Tea,Branch1", late)]
    root = fresh_dir(spark, "incremental")
    for batch in (rows, redelivered):
        spark.createDataFrame(batch, schemas.LANDING_LINES).write.mode("append").parquet(f"{root}/in")
        stream = spark.readStream.schema(schemas.LANDING_LINES).parquet(f"{root}/in")
        incremental.start(stream, f"{root}/out", f"{root}/cp").awaitTermination()
    got = bag(incremental.loaded_rows(spark, f"{root}/out").collect())
    everything = spark.createDataFrame(rows + redelivered, schemas.LANDING_LINES)
    menu, _ = landing.ingest_listing_files(everything)
    cons, _ = landing.ingest_sales_files(everything)
    want = bag([("menu", r.file, r.line_no, r.source, r.product, r.branch, None) for r in menu.collect()]
               + [("cons", r.file, r.line_no, r.source, r.product, None, r.consumer)
                  for r in cons.collect()])
    assert got == want and len(got) == 3
    quarantine = spark.read.parquet(f"{root}/out/quarantine").collect()
    assert [(r.file, r.line_no) for r in quarantine] == [("menu_a_20260101_1.txt", 2)]


def test_runs_resume_from_checkpoint(spark, small_dir):
    from pyspark.sql import functions as F

    from shelfstats.streaming import runs
    lines = tables.text_lines(spark, small_dir)
    root = fresh_dir(spark, "runs")
    first = F.col("line_no") <= 5
    for part in (lines.where(first), lines.where(~first)):
        part.write.mode("append").parquet(f"{root}/in")
        runs.run_word_count(spark, f"{root}/in", f"{root}/out", f"{root}/cp").awaitTermination()
    assert bag(runs.current_word_count(spark, f"{root}/out").collect()) == \
        bag(words.word_count(lines).collect())


def test_replayed_batch_rewrites_the_same_output(spark):
    t0 = datetime.datetime(2026, 1, 2)
    rows = [("menu_a_20260101_1.txt", 1, "Hot_Tea,Branch1", t0),
            ("cons_a_20260101_1.txt", 1, "Hot_Tea,5", t0),
            ("cons_a_20260101_1.txt", 2, "oops", t0)]
    batch = spark.createDataFrame(rows, schemas.LANDING_LINES)
    folder = fresh_dir(spark, "replay")
    incremental.load_batch(batch, 0, folder)
    first = bag(incremental.loaded_rows(spark, folder).collect())
    incremental.load_batch(batch, 0, folder)
    assert bag(incremental.loaded_rows(spark, folder).collect()) == first and len(first) == 2
    assert spark.read.parquet(f"{folder}/quarantine").count() == 1
    # A later batch redelivering the same files adds nothing.
    later = [(f, n, v, t0 + datetime.timedelta(days=3)) for f, n, v, _ in rows]
    incremental.load_batch(spark.createDataFrame(later, schemas.LANDING_LINES), 1, folder)
    assert bag(incremental.loaded_rows(spark, folder).collect()) == first


def test_snapshots_keep_the_same_state(spark, small_dir):
    sales = tables.consumption(spark, small_dir)
    root = fresh_dir(spark, "snap")
    sales.repartition(5).write.parquet(f"{root}/in")
    stream = spark.readStream.schema(schemas.CONSUMPTION).option("maxFilesPerTrigger", 1) \
        .parquet(f"{root}/in")
    changelog.start(totals.product_totals(stream), f"{root}/log", f"{root}/cp",
                    keys=["product"], values=["consumers"], snapshot_every=2).awaitTermination()
    snaps = spark.read.parquet(f"{root}/log_snapshots").select("batch_id").distinct().count()
    assert snaps >= 2
    assert bag(changelog.current_state(spark, f"{root}/log", ["product"], ["consumers"]).collect()) == \
        bag(mix.product_totals(sales, dedupe=False).collect())
    mid = changelog.current_state(spark, f"{root}/log", ["product"], ["consumers"], up_to=1)
    first_two = spark.read.parquet(f"{root}/log").where("batch_id <= 1")
    assert mid.count() == first_two.select("product").distinct().count()


def test_branch_consumers_from_two_streams(spark, odd_dir):
    """Any order of batches gives the totals of the whole tables, also after a restart and a replay."""
    from pyspark.sql import functions as F

    from shelfstats.operators import demand
    from shelfstats.streaming import ledger
    menu, sales = tables.listings(spark, odd_dir), tables.consumption(spark, odd_dir)
    root = fresh_dir(spark, "two-streams")
    early, common = F.col("source") <= "b", F.coalesce(F.col("product") < "M", F.lit(False))
    steps = [(sales.where(common), "sales"), (menu.where(early), "menu"), (sales.where(~common), "sales"),
             (menu.where(~early), "menu")]
    for i, (part, name) in enumerate(steps):
        for other in ("sales", "menu"):
            (part if other == name else (sales if other == "sales" else menu).limit(0)) \
                .coalesce(1).write.mode("append").parquet(f"{root}/{other}")
        streams = [spark.readStream.schema(s).option("maxFilesPerTrigger", 1).parquet(f"{root}/{n}")
                   for s, n in ((schemas.LISTINGS, "menu"), (schemas.CONSUMPTION, "sales"))]
        ledger.start(*streams, f"{root}/out", f"{root}/cp", balance_every=2).awaitTermination()
        if i == 1:
            seen = demand.branch_consumers(demand.branch_demand(menu.where(early), sales.where(common)))
            assert bag(ledger.branch_consumers(spark, f"{root}/out").collect()) == bag(seen.collect())
    want = bag(demand.branch_consumers(demand.branch_demand(menu, sales)).collect())
    assert bag(ledger.branch_consumers(spark, f"{root}/out").collect()) == want
    last = menu.where(~early).select("source", "product", "branch", F.lit(None).cast("int").alias("consumer"),
                                     F.lit(False).alias("is_sale"))
    for _ in range(2):
        ledger.add_batch(last, 3, f"{root}/out", 2)
    assert bag(ledger.branch_consumers(spark, f"{root}/out").collect()) == want
