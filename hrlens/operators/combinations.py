"""Which combinations of traits explain a rise between two periods.

Combinations grow by one trait at a time, and only from those that had enough
events: a longer one can't have more. So the search never touches the mass of
combinations that are too rare to tell anything.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlens.session import settle

MEASURES = ("cases_before", "events_before", "cases_after", "events_after")
RISES = "rank int, traits array<string>, cases_before bigint, events_before bigint, cases_after bigint, events_after bigint, excess_events double, chance double"


def _events() -> Column:
    return F.col("events_before") + F.col("events_after")


def _sums() -> list[Column]:
    return [F.sum(m).alias(m) for m in MEASURES]


def cells_of_frequent_traits(cases: DataFrame, traits: Sequence[str], least: int) -> DataFrame:
    """The cases summed per set of ``traits`` ("name=value", sorted), without those that had fewer than ``least`` events.

    Leaving these out merges most cells, so a trait may have a value for every team or person.
    """
    named = F.array(*[F.concat(F.lit(f"{t}="), F.col(t).cast("string")) for t in traits])
    cells = settle(cases.groupBy(F.array_sort(F.array_compact(named)).alias("cell")).agg(*_sums()))
    single = cells.select(F.explode("cell").alias("trait"), *MEASURES).groupBy("trait").agg(*_sums())
    frequent = single.where(_events() >= least).select("trait", F.col("trait").alias("kept"))
    held = cells.withColumn("id", F.monotonically_increasing_id()).select("id", *MEASURES, F.explode_outer("cell").alias("trait")).join(frequent, "trait", "left")
    held = held.groupBy("id", *MEASURES).agg(F.array_sort(F.collect_list("kept")).alias("traits"))
    return settle(held.groupBy("traits").agg(*_sums()))


def with_numbers(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``cells`` with numbers in place of traits, in the same order, and the ``trait`` of each ``number``.

    The search repeats every cell for each of its combinations, and numbers take a
    fraction of the room of names.
    """
    names = cells.select(F.explode("traits").alias("trait")).distinct().orderBy("trait")
    names = settle(names.withColumn("number", F.monotonically_increasing_id()))
    held = cells.withColumn("id", F.monotonically_increasing_id()).select("id", *MEASURES, F.explode_outer("traits").alias("trait")).join(names, "trait", "left")
    held = held.groupBy("id", *MEASURES).agg(F.array_sort(F.collect_list("number")).alias("traits"))
    return settle(held.drop("id")), names


def frequent_combinations(cells: DataFrame, least: int) -> DataFrame:
    """Every ``combination`` of traits with at least ``least`` events, once for each cell that it holds for.

    The first is the empty combination, which holds for all cells.
    """
    held = cells.withColumn("combination", F.slice("traits", 1, 0))
    levels = []
    while True:
        enough = held.groupBy("combination").agg(F.sum(_events()).alias("events")).where(F.col("events") >= least)
        # Once written, a short list is known to be short, and the cells stay where they are.
        held = settle(held.join(settle(enough.select("combination")), "combination", "left_semi"))
        if held.isEmpty():
            break
        levels.append(held)
        last = F.try_element_at("combination", F.lit(-1))
        longer = F.filter("traits", lambda trait: last.isNull() | (trait > last))
        held = held.select("traits", *MEASURES, "combination", F.explode(longer).alias("trait"))
        held = held.withColumn("combination", F.concat("combination", F.array("trait"))).drop("trait")
    found = held
    for level in levels:
        found = found.unionByName(level)
    return found


def _surprise(before: Column, after: Column, share: Column) -> Column:
    """How far events depart from having ``share`` of them later; e to minus this bounds the chance of such a split."""
    total = before + after
    terms = [n * F.ln(F.try_divide(n, total * part)) for n, part in ((before, 1 - share), (after, share))]
    return F.coalesce(terms[0], F.lit(0.0)) + F.coalesce(terms[1], F.lit(0.0))


def _compared(sums: DataFrame, whole: dict[str, int]) -> DataFrame:
    """Adds ``rise``, how far each combination departs from its earlier rate, and ``apart``, how far it and the rest depart from the change of the ``whole``.

    Both are zero for combinations that fell, or rose less than the whole.
    """
    own = {m: F.col(m).cast("double") for m in MEASURES}
    rest = {m: F.lit(float(whole[m])) - own[m] for m in MEASURES}
    growth = whole["events_after"] * whole["cases_before"], whole["events_before"] * whole["cases_after"]

    def surprise(of: dict[str, Column], later: float, earlier: float) -> tuple[Column, Column]:
        share = F.try_divide(of["cases_after"] * later, of["cases_after"] * later + of["cases_before"] * earlier)
        more = of["events_after"] > (of["events_before"] + of["events_after"]) * share
        return _surprise(of["events_before"], of["events_after"], share), more

    rise, rose = surprise(own, 1.0, 1.0)
    inside, stands_out = surprise(own, *map(float, growth))
    outside, _ = surprise(rest, *map(float, growth))
    return sums.withColumns({"rise": F.when(rose, rise).otherwise(0.0), "apart": F.when(stands_out, inside + outside).otherwise(0.0)})


def explain_rise(cases: DataFrame, traits: Sequence[str], least: int = 10, chance: float = 0.05, most: int = 20) -> DataFrame:
    """The combinations of ``traits`` that explain why events rose between two periods, strongest first.

    ``cases`` has ``cases_before``, ``events_before``, ``cases_after`` and
    ``events_after`` for any groups of rows; a null trait is not part of any
    combination. First comes the combination whose change stands out most from that of
    all others. Its cases are then taken away, and the next one has to explain
    what is left, so one cause is not reported under many names. Of combinations
    that hold for the same cases, the one with the fewest traits is named. If
    no combination stands out but the rest has risen as a whole, the last row has no traits.

    ``chance`` limits the probability that any combination at all is reported if
    no rate has changed; the column of that name is the limit for its row. Combinations with fewer than ``least`` events are not
    considered, nor are those without earlier cases. ``excess_events`` is the number
    of later events beyond the earlier rate. At most ``most`` rows are returned.
    """
    spark = cases.sparkSession
    cells = cells_of_frequent_traits(cases, traits, least)
    whole = cells.agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES]).first().asDict()
    numbered, names = with_numbers(cells)
    held = frequent_combinations(numbered, least)
    sums = settle(_compared(held.groupBy("combination").agg(*_sums()), whole))
    tested = max(sums.count(), 1)
    enough = math.log(tested / chance)
    held = settle(held.join(sums.where((F.col("rise") >= enough) | (F.size("combination") == 0)).select("combination"), "combination", "left_semi"))
    found = []
    while len(found) < most:
        left = _compared(held.groupBy("combination").agg(*_sums()), whole).where((F.col("rise") >= enough) & (_events() >= least))
        left = left.where((F.col("apart") >= enough) | (F.size("combination") == 0))
        best = left.orderBy(F.size("combination") == 0, F.desc("apart"), F.size("combination"), "combination").first()
        if best is None:
            break
        excess = best.events_after - best.cases_after * best.events_before / best.cases_before
        traits = [r.trait for r in names.where(F.col("number").isin(best.combination)).orderBy("number").collect()]
        found.append((len(found) + 1, traits, *[best[m] for m in MEASURES], excess, tested * math.exp(-best.rise)))
        explained = F.array(*[F.lit(number) for number in best.combination]).cast("array<bigint>")
        held = held.where(F.size(F.array_except(explained, F.col("traits"))) > 0)
        whole = {m: whole[m] - best[m] for m in MEASURES}
    return spark.createDataFrame(found, RISES)
