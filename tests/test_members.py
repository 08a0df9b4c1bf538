"""Member JSON lines: flattening, quarantine, phones and the inferred schema."""

from __future__ import annotations

import json

from shelfstats import schemas
from shelfstats.plans import ingest
from shelfstats.sources import members

# Made-up member records; none describes a real person.
GOOD = {"firstName": "Ana", "lastName": "Zed", "isAlive": True, "age": 41,
        "address": {"streetAddress": "1 Oak Lane", "city": "Lowmarsh", "state": "NB",
                    "postalCode": "01234"},
        "phoneNumbers": [{"type": "home", "number": "555-0100"},
                         {"type": "mobile", "number": "555-0101"}],
        "children": [], "spouse": None, "favorite": "Hot_Tea"}
DOCS = [
    json.dumps(GOOD),
    json.dumps({**GOOD, "age": "39", "address": None, "phoneNumbers": None}),
    json.dumps({**GOOD, "age": "3x", "firstName": "Zoë"}, ensure_ascii=True),
    json.dumps({**GOOD, "age": 7.5}),
    json.dumps({k: v for k, v in GOOD.items() if k not in ("children", "favorite")}),
    json.dumps(GOOD)[:40],
    "[1, 2]",
    "",
]


def docs(spark):
    return spark.createDataFrame([("members_1.json", i + 1, d) for i, d in enumerate(DOCS)],
                                 schemas.MEMBER_DOCS)


def test_flatten_and_quarantine(spark):
    parsed = members.parsed_members(docs(spark))
    flat = {r.line_no: r for r in members.flatten_members(parsed).collect()}
    bad = sorted(r.line_no for r in members.quarantined_members(parsed).collect())
    assert sorted(flat) == [1, 2, 3, 4, 5]
    assert bad == [6, 7]
    assert flat[1].age == 41 and flat[1].n_phones == 2 and flat[1].city == "Lowmarsh"
    assert flat[2].age == 39 and flat[2].city is None and flat[2].n_phones is None
    assert flat[3].age is None and flat[3].first_name == "Zoë"
    assert flat[4].age is None
    assert flat[5].children is None and flat[5].favorite is None and flat[1].children == []


def test_phone_numbers_and_cities(spark):
    parsed = members.parsed_members(docs(spark))
    phones = sorted((r.line_no, r.position, r.type) for r in members.member_phone_numbers(parsed).collect())
    assert phones == [(n, p, t) for n in (1, 3, 4, 5) for p, t in ((1, "home"), (2, "mobile"))]
    cities = {(r.state, r.city): (r.n_members, r.n_alive) for r in members.members_by_city(parsed).collect()}
    assert cities == {("NB", "Lowmarsh"): (4, 4), (None, None): (1, 1)}


def test_schema_paths_walk_nested_fields():
    from pyspark.sql import types as T
    schema = T.StructType([
        T.StructField("a", T.LongType()),
        T.StructField("b", T.StructType([T.StructField("c", T.StringType())])),
        T.StructField("p", T.ArrayType(T.StructType([T.StructField("t", T.BooleanType())]))),
        T.StructField("k", T.ArrayType(T.StringType())),
    ])
    assert ingest.schema_paths(schema) == [
        ("a", "bigint"), ("b", "struct"), ("b.c", "string"),
        ("p", "array<struct>"), ("p[].t", "boolean"), ("k", "array<string>")]


def test_trailing_text_is_quarantined(spark):
    # Made-up lines: one object with trailing text, one clean object.
    rows = [("members_2.json", 1, '{"firstName": "Ana"} trailing'),
            ("members_2.json", 2, ' {"firstName": "Bo"} ')]
    parsed = members.parsed_members(spark.createDataFrame(rows, schemas.MEMBER_DOCS))
    assert [r.line_no for r in members.quarantined_members(parsed).collect()] == [1]
    assert [r.first_name for r in members.flatten_members(parsed).collect()] == ["Bo"]


def test_repeated_keys_and_loose_json(spark):
    # Made-up lines: repeated keys count by their last value; other lines are no valid object.
    good = ['{"firstName": "Ana", "firstName": "Bo", "address": {"city": "X", "city": "Y"}}']
    bad = ['{"a": 1}, "b": 2', '{"a": 1}} x', '{"a": 1}, "end": 1} x', "{'a': 1}", '{"a": NaN}', '"{}"', "{}{}"]
    rows = [("members_3.json", i, line) for i, line in enumerate(good + bad)]
    parsed = members.parsed_members(spark.createDataFrame(rows, schemas.MEMBER_DOCS))
    assert [(r.first_name, r.city) for r in members.flatten_members(parsed).collect()] == [("Bo", "Y")]
    assert {r.doc for r in members.quarantined_members(parsed).collect()} == set(bad)


def _python_flat(doc: str):
    """Plain-Python reading of the flattening rules, for comparison."""
    try:
        obj = json.loads(doc)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    age = obj.get("age")
    if isinstance(age, bool) or not (isinstance(age, int) or (isinstance(age, str) and age.isascii()
                                                            and age.isdigit())):
        age = None
    else:
        age = int(age)
    address = obj.get("address") if isinstance(obj.get("address"), dict) else {}
    phones = obj.get("phoneNumbers")
    return (obj.get("firstName"), age, address.get("city"),
            len(phones) if isinstance(phones, list) else None, obj.get("favorite"))


def test_random_records_flatten_like_python(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st
    # Made-up member records with every field optional and ages of mixed types.
    record = st.fixed_dictionaries({}, optional={
        "firstName": st.sampled_from(["Ana", "Zoë", "Øerul"]),
        "age": st.one_of(st.none(), st.integers(-5, 120), st.sampled_from(["39", "3x", "", "٣"])),
        "address": st.one_of(st.none(), st.fixed_dictionaries({}, optional={
            "city": st.sampled_from(["Lowmarsh", "Ébène"])})),
        "phoneNumbers": st.one_of(st.none(), st.lists(st.fixed_dictionaries(
            {"type": st.just("home"), "number": st.just("555-0100")}), max_size=3)),
        "favorite": st.sampled_from(["Hot_Tea", "Velvet_Hazel "]),
    })
    line = st.one_of(record.map(lambda r: json.dumps(r, ensure_ascii=False)),
                     record.map(json.dumps), record.map(lambda r: json.dumps(r)[:-1]))

    @settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
    @given(lines=st.lists(line, min_size=1, max_size=8))
    def check(lines):
        rows = [("members_r.json", i + 1, d) for i, d in enumerate(lines)]
        parsed = members.parsed_members(spark.createDataFrame(rows, schemas.MEMBER_DOCS))
        got = {r.line_no: (r.first_name, r.age, r.city, r.n_phones, r.favorite)
               for r in members.flatten_members(parsed).collect()}
        want = {i + 1: _python_flat(d) for i, d in enumerate(lines) if _python_flat(d) is not None}
        assert got == want

    check()


def test_only_single_objects_count(spark):
    """Lines made up for the test: odd values stay, anything but one object goes."""
    good = ['{"isAlive":"yes","firstName":"A"}', '{"isAlive":1,"firstName":"A"}', '{"address":"x","firstName":"A"}',
            '{"children":"x","firstName":"A"}', '\t{"firstName":"A"} \r']
    bad = ["{'firstName':'A'}", '{"age":NaN}', '{"a":1} {"b":2}', '{"a":1} junk}', '{"a":1},{"b":2}', "[]", "1",
           '{"a":1}, "b":{}', '{"a":']
    rows = [("f", i, doc) for i, doc in enumerate(good + bad)]
    parsed = members.parsed_members(spark.createDataFrame(rows, schemas.MEMBER_DOCS))
    flat = members.flatten_members(parsed).collect()
    assert sorted(r.line_no for r in flat) == list(range(len(good)))
    assert {(r.first_name, r.is_alive, r.city, r.children) for r in flat} == {("A", None, None, None)}
