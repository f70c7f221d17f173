"""Explanations of a rise: every combination against a plain enumeration, planted causes, and quiet data."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from conftest import folder

from hrlens import jobs
from hrlens.operators.combinations import MEASURES, cells_of_frequent_traits, explain_rise, frequent_combinations, with_numbers

TRAITS = ("region", "level", "team", "shift")
SCHEMA = ", ".join(f"{t} string" for t in TRAITS) + ", " + ", ".join(f"{m} bigint" for m in MEASURES)


def made_up_cases(cause=lambda row: 1.0) -> list[tuple]:
    """Made-up groups of employees: one exit in fifty cases, times ``cause`` in the later period."""
    draw = np.random.default_rng(5)
    rows = []
    for region, level, team in itertools.product(["NA", "EMEA", None], ["L1", "L2", "L3"], range(12)):
        row = (region, level, f"{region}-{team}", "day" if region == "NA" else "night")
        cases = [int(n) for n in draw.integers(100, 300, 2)]
        rows.append((*row, cases[0], int(draw.binomial(cases[0], 0.02)), cases[1], int(draw.binomial(cases[1], min(1.0, 0.02 * cause(row))))))
    return rows


def sums_by_enumeration(rows: list[tuple], least: int) -> dict[tuple, tuple]:
    sums: dict[tuple, Counter] = {}
    for row in rows:
        own = sorted(f"{t}={v}" for t, v in zip(TRAITS, row, strict=False) if v is not None)
        for size in range(len(own) + 1):
            for chosen in itertools.combinations(own, size):
                sums.setdefault(chosen, Counter()).update(dict(zip(MEASURES, row[len(TRAITS) :], strict=True)))
    return {c: tuple(s[m] for m in MEASURES) for c, s in sums.items() if s["events_before"] + s["events_after"] >= least}


@pytest.mark.parametrize("least", [1, 6])
def test_search_finds_every_frequent_combination(spark, least):
    rows = made_up_cases()
    cells = cells_of_frequent_traits(spark.createDataFrame(rows, SCHEMA), TRAITS, least)
    found = frequent_combinations(cells, least).groupBy("combination").sum(*MEASURES).collect()
    assert {tuple(r[0]): tuple(r)[1:] for r in found} == sums_by_enumeration(rows, least)


def test_numbers_stand_for_traits_in_the_same_order(spark):
    cells = cells_of_frequent_traits(spark.createDataFrame(made_up_cases(), SCHEMA), TRAITS, 1)
    numbered, names = with_numbers(cells)
    assert numbered.schema["traits"].dataType.elementType.typeName() == "long"
    named = {r.number: r.trait for r in names.collect()}
    assert [named[number] for number in sorted(named)] == sorted(named.values())
    back = sorted(([named[n] for n in r.traits], *[r[m] for m in MEASURES]) for r in numbered.collect())
    assert back == sorted((r.traits, *[r[m] for m in MEASURES]) for r in cells.collect())


def test_a_planted_cause_is_named_once(spark):
    rows = made_up_cases(lambda row: 8.0 if row[:2] == ("EMEA", "L2") else 1.0)
    found = explain_rise(spark.createDataFrame(rows, SCHEMA), TRAITS).collect()
    assert [r.traits for r in found] == [["level=L2", "region=EMEA"]]
    sums = sums_by_enumeration(rows, 10)
    cases_before, before, cases_after, after = sums["level=L2", "region=EMEA"]
    assert found[0].excess_events == pytest.approx(after - cases_after * before / cases_before)
    share = cases_after / (cases_before + cases_after)
    split = ((before, 1 - share), (after, share))
    rise = sum(n * math.log(n / ((before + after) * part)) for n, part in split if n)
    assert found[0].chance == pytest.approx(len(sums) * math.exp(-rise))


def test_two_causes_and_a_rise_everywhere(spark):
    two = made_up_cases(lambda row: 12.0 if row[:2] == ("EMEA", "L2") or row[:2] == ("NA", "L3") else 1.0)
    found = explain_rise(spark.createDataFrame(two, SCHEMA), TRAITS).collect()
    # Everybody in NA works by day and nobody else does, so both traits name the same group.
    assert {tuple(r.traits) for r in found} == {("level=L2", "region=EMEA"), ("level=L3", "region=NA")}
    everywhere = explain_rise(spark.createDataFrame(made_up_cases(lambda row: 4.0), SCHEMA), TRAITS).first()
    assert everywhere.traits == []


def test_nothing_to_explain(spark):
    assert explain_rise(spark.createDataFrame(made_up_cases(), SCHEMA), TRAITS).isEmpty()
    assert explain_rise(spark.createDataFrame([], SCHEMA), TRAITS).isEmpty()
    # Without earlier cases there is no rate to rise from.
    assert explain_rise(spark.createDataFrame([("NA", "L1", "x", "day", 0, 0, 100, 50)], SCHEMA), TRAITS).isEmpty()


def test_exits_are_compared_over_the_same_months(spark):
    found = jobs.exits_explained(spark, folder("odd"))
    assert found.columns == ["rank", "traits", "cases_before", "exits_before", "cases_after", "exits_after", "excess_exits", "chance"]
    assert found.where("exits_after > cases_after or chance > 0.05 or excess_exits <= 0").isEmpty()
