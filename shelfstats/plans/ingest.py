"""Batch ingest jobs: delivered files and member JSON into stored tables.

Valid rows are appended to a stored table and invalid lines to a
quarantine table.  A file that was loaded completely is not loaded again, so re-running an ingest over the same landing data adds
nothing.  Everything is a DataFrame plan; no row passes through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfstats import schemas
from shelfstats.functions.lines import NULL_MARK
from shelfstats.operators import demand, timeline
from shelfstats.plans import catalog
from shelfstats.sources import landing, members, tables
from shelfstats.workspace import fresh_dir, fresh_name

RELOADED_SOURCE = "b"


def _table_exists(spark: SparkSession, table: str) -> bool:
    return catalog.exists(spark, table)


def _without_files_of(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Lines of files that ``table`` holds nothing of."""
    if not _table_exists(spark, table):
        return lines
    return lines.join(catalog.stored(spark, table).select("file").distinct(), "file", "left_anti")


def _append(df: DataFrame, table: str, path: str | None, by: list[str]) -> None:
    spark = df.sparkSession
    if _table_exists(spark, table):
        catalog.append_rows(df, table)
    elif by:
        catalog.write_partitioned(df, table, by, path)
    else:
        catalog.write_table(df, table, path)


def load_delivered_files(spark: SparkSession, lines: DataFrame, kind: str, table: str,
                         quarantine: str, path: str | None = None,
                         quarantine_path: str | None = None) -> DataFrame:
    """Load ``menu`` or ``cons`` files once each into ``table`` (partitioned by
    source) and their invalid lines into ``quarantine``; returns ``table``.

    Only each file's earliest delivery counts.  Files are listed in the table
    ``<table>_files`` once both outputs are written, and listed files are
    skipped.  After a stop between the writes, a rerun adds only what is
    missing from each output.
    """
    if kind not in ("cons", "menu"):
        raise ValueError(f"unknown kind {kind!r}")
    done = f"{table}_files"
    fresh = _without_files_of(spark, lines.where(F.col("file").startswith(f"{kind}_")), done)
    # Both outputs come from one judgement of the lines, kept while they are
    # written; a lost executor's share is recomputed from the lineage.
    judged = landing.judged_lines(landing.earliest_deliveries(fresh)).persist()
    try:
        files = judged.select("file").distinct()
        rows = landing.sales_rows(judged) if kind == "cons" else landing.listing_rows(judged)
        _append(_without_files_of(spark, rows, table), table, path, ["source"])
        _append(_without_files_of(spark, landing.quarantined(judged), quarantine), quarantine,
                quarantine_path, [])
        _append(files, done, f"{path}_files" if path else None, [])
    finally:
        judged.unpersist()
    return catalog.stored(spark, table).select(*rows.columns)


def ingest_consumption_files(spark: SparkSession, tables_dir: str, table: str | None = None,
                             quarantine: str | None = None) -> DataFrame:
    """Load delivered sales files into a typed sales table; returns it."""
    table = table or fresh_name("sales_loaded")
    quarantine = quarantine or fresh_name("sales_quarantine")
    return load_delivered_files(spark, tables.landing_lines(spark, tables_dir), "cons", table,
                                quarantine, fresh_dir(spark, table), fresh_dir(spark, quarantine))


def ingest_listing_files(spark: SparkSession, tables_dir: str, table: str | None = None,
                         quarantine: str | None = None) -> DataFrame:
    """Load delivered listing files into a typed listings table; returns it."""
    table = table or fresh_name("listings_loaded")
    quarantine = quarantine or fresh_name("listings_quarantine")
    return load_delivered_files(spark, tables.landing_lines(spark, tables_dir), "menu", table,
                                quarantine, fresh_dir(spark, table), fresh_dir(spark, quarantine))


def load_delimited_table(spark: SparkSession, tables_dir: str, database: str | None = None,
                         table: str = "consc") -> DataFrame:
    """Declare a typed delimited-text sales table and append every delivery
    of every sales file to it, as a one-off setup does.

    Creates the namespace if absent, declares ``product STRING, consumer
    INT`` stored as comma-delimited text, appends the rows (a file delivered
    twice loads twice) and returns the table read back.  The table is
    listed by :func:`shelfstats.plans.catalog.list_tables`.
    """
    database = database or fresh_name("shop")
    catalog.create_database(spark, database, fresh_dir(spark, database))
    name = f"{database}.{table}"
    catalog.create_delimited_table(spark, name, "product STRING, consumer INT",
                                   path=fresh_dir(spark, table))
    catalog.append_rows(landing.delimited_sales_rows(tables.landing_lines(spark, tables_dir)), name)
    return catalog.stored(spark, name)


def load_sales_folder(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Append all comma-delimited sales files under ``folder`` to a typed table.

    Each line is ``product,consumer``; only a line feed ends it.  A count that
    is no 32-bit integer is NULL, as is a product that is empty or ``\\N``.
    The table is created if it does not exist, and returned.
    """
    table = table or fresh_name("sales_files")
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
    _append(landing.typed_sales_lines(lines, NULL_MARK), table, fresh_dir(spark, table), [])
    return catalog.stored(spark, table)


def database_setup(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Store every input as a typed table of one namespace and list its tables.

    Returns ``table_name, n_columns, n_rows``, counted from what the namespace
    holds.  A rerun points the tables to new files; old ones stay on disk.
    """
    database = database or fresh_name("chain")
    catalog.create_database(spark, database, fresh_dir(spark, database))
    for name in schemas.BY_TABLE:
        catalog.write_table(tables.read_table(spark, tables_dir, name), f"{database}.{name}",
                            fresh_dir(spark, name), mode="overwrite")
    counts = []
    for row in catalog.list_tables(spark, database).collect():
        held = catalog.stored(spark, f"{database}.{row.tableName}")
        counts.append(held.agg(F.lit(row.tableName.lower()).alias("table_name"),
                               F.lit(len(held.columns)).alias("n_columns"),
                               F.count(F.lit(1)).alias("n_rows")))
    return reduce(DataFrame.unionByName, counts)


def apply_deliveries(spark: SparkSession, tables_dir: str, listings: str | None = None,
                     sales: str | None = None) -> DataFrame:
    """Add delivered files to the chain's stored tables and show the effect.

    The tables ``listings`` and ``sales`` start as the chain's listings and
    consumption, if they do not exist, and take each delivered file once;
    invalid lines go to ``<table>_quarantine``.  So a rerun adds no rows.
    Returns each branch's new listings and its consumers before and after.
    """
    lines = tables.landing_lines(spark, tables_dir)
    held = []
    for kind, table, start in (("menu", listings or fresh_name("chain_listings"), "listings"),
                               ("cons", sales or fresh_name("chain_sales"), "consumption")):
        if not _table_exists(spark, table):
            rows = tables.read_table(spark, tables_dir, start).select(
                "*", F.lit(None).cast("string").alias("file"), F.lit(None).cast("int").alias("line_no"))
            catalog.write_partitioned(rows, table, ["source"], fresh_dir(spark, table))
        quarantine = f"{table}_quarantine"
        load_delivered_files(spark, lines, kind, table, quarantine, fresh_dir(spark, table),
                             fresh_dir(spark, quarantine))
        held.append(catalog.stored(spark, table))
    return demand.delivery_effect(*held)


def update_menu_history(spark: SparkSession, lines: DataFrame, history: str) -> DataFrame:
    """Bring the stored table ``history`` up to date with delivered listing files.

    Files are loaded once each into ``<history>_listings``.  Sources with files
    that the history doesn't know yet are worked out anew and replaced, so a
    late menu also corrects the days after it; other sources are not read.
    ``<history>_files`` names the known files and is written last: after a stop,
    the next run repeats what was not finished.
    """
    listings, known = f"{history}_listings", f"{history}_files"
    menu = load_delivered_files(spark, lines, "menu", listings, f"{history}_quarantine",
                                fresh_dir(spark, listings), fresh_dir(spark, history))
    new = _without_files_of(spark, menu, known).select("source", "file").distinct().persist()
    try:
        runs = timeline.listing_runs(menu.join(new.select("source").distinct(), "source", "left_semi"))
        if _table_exists(spark, history):
            catalog.replace_partitions(runs, history)
        else:
            catalog.write_partitioned(runs, history, ["source"], fresh_dir(spark, history), replaceable=True)
        _append(new.select("file"), known, fresh_dir(spark, known), [])
    finally:
        new.unpersist()
    return catalog.stored(spark, history).select("source", "branch", "product", "valid_from", "valid_to")


def menu_history(spark: SparkSession, tables_dir: str, history: str | None = None) -> DataFrame:
    """Store from when until when each source offered a branch each product; returns the table."""
    return update_menu_history(spark, tables.landing_lines(spark, tables_dir), history or fresh_name("menu_history"))


def reload_source_partition(spark: SparkSession, tables_dir: str, source: str = RELOADED_SOURCE,
                            table: str | None = None) -> DataFrame:
    """Replace one source's stored sales with a fresh load of its files.

    The stored sales table (created from ``consumption`` partitioned by
    source when it does not exist) gets its ``source`` partition replaced
    by the valid rows of that source's delivered files, each file once.
    Other partitions are untouched, and a rerun gives the same table.
    """
    table = table or fresh_name("sales_by_source")
    if not _table_exists(spark, table):
        catalog.write_partitioned(tables.consumption(spark, tables_dir), table, ["source"],
                                  fresh_dir(spark, table))
    lines = tables.landing_lines(spark, tables_dir).where(
        F.col("file").startswith(f"cons_{source}_"))
    rows, _ = landing.ingest_sales_files(lines)
    fresh = rows.where(F.col("source") == F.lit(source)).select("product", "consumer")
    catalog.replace_partition(spark, table, "source", source, fresh)
    return catalog.stored(spark, table).select("source", "product", "consumer")


def ingest_member_json(spark: SparkSession, tables_dir: str, table: str | None = None,
                       quarantine: str | None = None) -> DataFrame:
    """Flatten member JSON lines into a typed table and quarantine lines
    that are not one JSON object; returns the stored table.

    Each line is parsed once; the parsed lines are written once and both
    outputs read them.  The raw text is kept only for lines that go to
    quarantine, so staging does not copy every document.
    """
    table = table or fresh_name("members")
    quarantine = quarantine or fresh_name("members_quarantine")
    parsed = members.parsed_members(tables.member_docs(spark, tables_dir))
    staged = catalog.write_table(
        parsed.select("file", "line_no",
                      F.when(~F.col("is_object"), F.col("doc")).alias("doc"), "is_object",
                      "m"),
        fresh_name("members_parsed"), fresh_dir(spark, "members_parsed"))
    catalog.write_table(members.quarantined_members(staged), quarantine, fresh_dir(spark, quarantine))
    return catalog.write_table(members.flatten_members(staged), table, fresh_dir(spark, table))


def _type_name(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StructType):
        return "struct"
    if isinstance(dtype, T.ArrayType):
        return f"array<{_type_name(dtype.elementType)}>"
    if isinstance(dtype, T.BooleanType):
        return "boolean"
    if isinstance(dtype, T.IntegralType):
        return "bigint"
    if isinstance(dtype, T.FractionalType):
        return "bigint" if isinstance(dtype, T.DecimalType) and dtype.scale == 0 else "double"
    return "string"


def schema_paths(schema: T.StructType, prefix: str = "") -> list[tuple[str, str]]:
    """``(path, type)`` for every field of a nested schema, depth first.

    Fields of objects read ``parent.child``; fields of objects inside
    arrays read ``parent[].child``.
    """
    out: list[tuple[str, str]] = []
    for field in schema.fields:
        path = f"{prefix}{field.name}"
        out.append((path, _type_name(field.dataType)))
        inner = field.dataType
        suffix = "."
        while isinstance(inner, T.ArrayType):
            inner = inner.elementType
            suffix = "[]" + suffix
        if isinstance(inner, T.StructType):
            out.extend(schema_paths(inner, path + suffix))
    return out


def member_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``path, type``: the nested schema the member JSON lines imply.

    One aggregation widens the types over all valid lines: integers with
    decimals give doubles, and other mixtures, or values only ever NULL, give
    strings.  Field names are case-sensitive.  Only the resulting schema,
    which is metadata, is walked on the driver.  A line that repeats a key adds
    nothing, unless the session sets ``spark.sql.variant.allowDuplicateKeys``.
    """
    parsed = members.parsed_members(tables.member_docs(spark, tables_dir)).where("is_object")
    found = parsed.agg(F.schema_of_variant_agg(F.try_parse_json("doc"))).first()[0]
    rows = []
    if found and found.startswith("OBJECT<"):
        rows = schema_paths(T.DataType.fromDDL(found.replace("OBJECT<", "STRUCT<")))
    return spark.createDataFrame(rows, "path string, type string")


# Expected-result SQL (DuckDB) over ``consumption``, ``landing_lines`` and
# ``member_docs``.
RELOAD_SOURCE_PARTITION_SQL = """
SELECT source, product, consumer FROM consumption WHERE source <> 'b'
UNION ALL
SELECT source, product, consumer FROM (""" + landing.INGEST_CONSUMPTION_FILES_SQL + """)
WHERE source = 'b' AND starts_with(file, 'cons_b_')
"""

DATABASE_SETUP_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, {len(schema)} AS n_columns, COUNT(*) AS n_rows FROM {name}"
    for name, schema in schemas.BY_TABLE.items())

APPLY_DELIVERIES_SQL = """
WITH m AS (SELECT source, product, branch, 0 AS is_new FROM listings UNION ALL
           SELECT source, product, branch, 1 FROM (""" + landing.INGEST_LISTING_FILES_SQL + """)),
     s AS (SELECT source, product, consumer, 0 AS is_new FROM consumption UNION ALL
           SELECT source, product, consumer, 1 FROM (""" + landing.INGEST_CONSUMPTION_FILES_SQL + """)),
     t AS (SELECT source, product, SUM(consumer) FILTER (WHERE is_new = 0) AS before,
                  SUM(consumer) AS after FROM s GROUP BY source, product)
SELECT m.branch, CAST(SUM(is_new) AS BIGINT) AS n_new_listings,
       CAST(SUM(before) FILTER (WHERE is_new = 0) AS BIGINT) AS consumers_before,
       CAST(SUM(after) AS BIGINT) AS consumers_after
FROM m LEFT JOIN t ON m.source = t.source AND m.product = t.product GROUP BY m.branch
"""

INGEST_MEMBER_JSON_SQL = """
WITH v AS (SELECT file, line_no, TRY_CAST(doc AS JSON) AS j FROM member_docs
           WHERE doc <> '' AND json_type(TRY_CAST(doc AS JSON)) = 'OBJECT')
SELECT file, line_no, j->>'$.firstName' AS first_name, j->>'$.lastName' AS last_name,
       CAST(j->'$.isAlive' AS BOOLEAN) AS is_alive,
       CASE WHEN json_type(j->'$.age') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.age' AS BIGINT)
            WHEN json_type(j->'$.age') = 'VARCHAR' AND regexp_full_match(j->>'$.age', '[0-9]+')
            THEN TRY_CAST(j->>'$.age' AS BIGINT) END AS age,
       j->>'$.address.streetAddress' AS street, j->>'$.address.city' AS city,
       j->>'$.address.state' AS state, j->>'$.address.postalCode' AS postal_code,
       CASE WHEN json_type(j->'$.phoneNumbers') = 'ARRAY'
            THEN CAST(json_array_length(j->'$.phoneNumbers') AS INTEGER) END AS n_phones,
       CASE WHEN json_type(j->'$.children') = 'ARRAY'
            THEN CAST(j->'$.children' AS VARCHAR[]) END AS children,
       j->>'$.spouse' AS spouse, j->>'$.favorite' AS favorite
FROM v
"""
