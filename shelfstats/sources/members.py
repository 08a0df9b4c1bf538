"""Member records delivered as JSON lines.

A line counts only if it is one valid JSON object.  A value of an unexpected
type gives NULL for its field and the record stays; where an object repeats a
key, the last value counts.  Escaped and raw non-ASCII text read the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Fields of a member record and the types they are read as; ``age`` keeps its own.
FIELDS = {
    "firstName": "string", "lastName": "string", "isAlive": "boolean", "age": "variant",
    "address": "struct<streetAddress: string, city: string, state: string, postalCode: string>",
    "phoneNumbers": "array<struct<type: string, number: string>>", "children": "array<string>",
    "spouse": "string", "favorite": "string",
}
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_object(doc: Column) -> Column:
    """Whether a line holds one JSON object and nothing else.

    The parser stops after the first complete value.  So the line is parsed as
    a field with another one behind it, its hash: whatever follows the object
    hides that field, adds a third or makes the whole invalid.
    """
    mark = F.xxhash64(doc).cast("string")
    fields = F.from_json(F.concat(F.lit('{"line":'), doc, F.lit(',"end":'), mark, F.lit("}")), "map<string, string>",
                         STRICT)
    alone = (F.size(fields) == 2) & (fields["end"] == mark) & doc.rlike(r"^\s*\{")
    return F.coalesce(alone, F.lit(False))


def parsed_members(docs: DataFrame) -> DataFrame:
    """``file, line_no, doc, is_object, m`` for every non-empty line, ``m`` being its known fields.

    Unpacking both from an array keeps later filters on them from being moved
    below the parsing, which would then run once more for each.
    """
    schema = ", ".join(f"{name} {kind}" for name, kind in FIELDS.items())
    line = F.struct(is_one_object(F.col("doc")).alias("is_object"), F.from_json("doc", schema, STRICT).alias("m"))
    return docs.where(F.col("doc") != "").select("file", "line_no", "doc", F.inline(F.array(line)))


def _age() -> Column:
    age = F.col("m.age")
    kind = F.schema_of_variant(age)
    as_text = F.try_variant_get(age, "$", "string")
    return (F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"),
                   F.try_variant_get(age, "$", "bigint"))
            .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint")))


def flatten_members(parsed: DataFrame) -> DataFrame:
    """One typed flat row per valid member line."""
    phones = F.col("m.phoneNumbers")
    return parsed.where("is_object").select(
        "file", "line_no",
        F.col("m.firstName").alias("first_name"),
        F.col("m.lastName").alias("last_name"),
        F.col("m.isAlive").alias("is_alive"),
        _age().alias("age"),
        F.col("m.address.streetAddress").alias("street"),
        F.col("m.address.city").alias("city"),
        F.col("m.address.state").alias("state"),
        F.col("m.address.postalCode").alias("postal_code"),
        F.when(phones.isNotNull(), F.size(phones)).cast("int").alias("n_phones"),
        F.col("m.children").alias("children"),
        F.col("m.spouse").alias("spouse"),
        F.col("m.favorite").alias("favorite"),
    )


def quarantined_members(parsed: DataFrame) -> DataFrame:
    """``file, line_no, doc`` of non-empty lines that are not a JSON object."""
    return parsed.where(~F.col("is_object")).select("file", "line_no", "doc")


def member_phone_numbers(parsed: DataFrame) -> DataFrame:
    """``file, line_no, position, type, number``: one row per phone number."""
    return (parsed.where("is_object")
            .select("file", "line_no", F.posexplode("m.phoneNumbers").alias("pos", "p"))
            .select("file", "line_no", (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("p.type").alias("type"), F.col("p.number").alias("number")))


def members_by_city(parsed: DataFrame) -> DataFrame:
    """``state, city, n_members, n_alive`` over valid member lines."""
    return (parsed.where("is_object")
            .groupBy(F.col("m.address.state").alias("state"), F.col("m.address.city").alias("city"))
            .agg(F.count(F.lit(1)).alias("n_members"),
                 F.count_if(F.col("m.isAlive")).alias("n_alive")))


def members_by_favorite(parsed: DataFrame, sales: DataFrame) -> DataFrame:
    """``favorite, n_members, consumers``: members per favourite beverage and
    that beverage's true chain-wide consumers (NULL if it never sold).

    Sales are summed per product before the join, so only one row per
    product meets the member counts.
    """
    fans = (parsed.where("is_object").where(F.col("m.favorite").isNotNull())
            .groupBy(F.col("m.favorite").alias("favorite"))
            .agg(F.count(F.lit(1)).alias("n_members")))
    sold = (sales.where(F.col("product").isNotNull())
            .groupBy(F.col("product").alias("favorite"))
            .agg(F.sum("consumer").cast("bigint").alias("consumers")))
    return fans.join(sold, "favorite", "left")


# Expected-result SQL (DuckDB) over a table named ``member_docs``; a line counts
# when it is valid JSON whose top-level value is an object.
_VALID = """
WITH v AS (SELECT file, line_no, TRY_CAST(doc AS JSON) AS j FROM member_docs
           WHERE doc <> '' AND json_type(TRY_CAST(doc AS JSON)) = 'OBJECT')
"""

MEMBERS_BY_CITY_SQL = _VALID + """
SELECT j->>'$.address.state' AS state, j->>'$.address.city' AS city,
       CAST(COUNT(*) AS BIGINT) AS n_members,
       CAST(COUNT(*) FILTER (WHERE CAST(j->'$.isAlive' AS BOOLEAN)) AS BIGINT) AS n_alive
FROM v GROUP BY 1, 2
"""

MEMBER_PHONE_NUMBERS_SQL = _VALID + """
SELECT file, line_no, CAST(i AS INTEGER) AS position,
       j->'$.phoneNumbers'->(i - 1)->>'$.type' AS type,
       j->'$.phoneNumbers'->(i - 1)->>'$.number' AS number
FROM (SELECT file, line_no, j,
             unnest(range(1, CAST(COALESCE(json_array_length(j->'$.phoneNumbers'), 0) AS BIGINT) + 1)) AS i FROM v)
"""

MEMBER_QUARANTINE_SQL = """
SELECT file, line_no, doc FROM member_docs
WHERE doc <> '' AND json_type(TRY_CAST(doc AS JSON)) IS DISTINCT FROM 'OBJECT'
"""

MEMBERS_BY_FAVORITE_SQL = """
WITH v AS (SELECT TRY_CAST(doc AS JSON) AS j FROM member_docs
           WHERE doc <> '' AND json_type(TRY_CAST(doc AS JSON)) = 'OBJECT'),
     f AS (SELECT j->>'$.favorite' AS favorite, COUNT(*) AS n_members FROM v
           WHERE j->>'$.favorite' IS NOT NULL GROUP BY 1),
     s AS (SELECT product, SUM(consumer) AS consumers FROM consumption
           WHERE product IS NOT NULL GROUP BY product)
SELECT f.favorite, CAST(f.n_members AS BIGINT) AS n_members, CAST(s.consumers AS BIGINT) AS consumers
FROM f LEFT JOIN s ON f.favorite = s.product
"""
