"""Households against a plain search over shared numbers.

All members and numbers are made up for the test.
"""

from __future__ import annotations

import random

from helpers import bag
from shelfstats.operators.households import linked_members
from shelfstats.plans import reports
from shelfstats.sources import members, tables


def plain_groups(records, numbers):
    holders, of = {}, {}
    for file, line, number in numbers:
        if number:
            holders.setdefault(number, set()).add((file, line))
            of.setdefault((file, line), set()).add(number)
    rows, seen = [], set()
    for start in sorted(records, key=lambda r: (r[0].encode(), r[1])):
        if start in seen:
            continue
        group, todo = {start}, [start]
        while todo:
            for number in of.get(todo.pop(), ()):
                new = holders[number] - group
                group |= new
                todo += new
        seen |= group
        rows += [(*r, *start, len(group)) for r in group]
    return bag(rows)


def grouped(spark, records, numbers):
    return bag(linked_members(spark.createDataFrame(records, "file string, line_no int"),
                              spark.createDataFrame(numbers, "file string, line_no int, number string")).collect())


def test_random_links(spark):
    rng = random.Random(2)
    records = [(f, n) for f in ("b", "B", "ä", "a10", "a9") for n in range(1, 61)]
    numbers = [(*rng.choice(records), rng.choice([None, "", *map(str, range(400))])) for _ in range(330)]
    assert grouped(spark, records, numbers) == plain_groups(records, numbers)


def test_long_chain_and_hot_number(spark):
    records = [("f", n) for n in range(1, 401)]
    chain = [("f", n, str(n // 2 * 2 + side)) for n in range(1, 200) for side in (0, 2 * (n % 2))]
    hot = [("f", n, "hot") for n in range(250, 401)] * 2
    assert grouped(spark, records, chain + hot) == plain_groups(records, chain + hot)


def test_nobody_linked(spark):
    assert grouped(spark, [("f", 1), ("f", 2)], [("f", 1, ""), ("f", 2, None)]) == \
        bag([("f", 1, "f", 1, 1), ("f", 2, "f", 2, 1)])
    assert grouped(spark, [], []) == []


def test_member_records(spark, odd_dir):
    parsed = members.parsed_members(tables.member_docs(spark, odd_dir))
    records = [(r.file, r.line_no) for r in parsed.where("is_object").collect()]
    numbers = [(r.file, r.line_no, r.number) for r in members.member_phone_numbers(parsed).collect()]
    assert bag(reports.linked_members(spark, odd_dir).collect()) == plain_groups(records, numbers)
