"""Taking in a new delivery of extracts: only what can be read, and only what changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlens.functions.text import trimmed
from hrlens.plans.checks import UNMAPPED_SCOPE, row_fingerprint, unmapped_value_report
from hrlens.plans.clean import CleanTables
from hrlens.session import settle
from hrlens.sources.extracts import APPROVALS, FACTS
from hrlens.sources.store import TableStore

CHANGES_AREA = "changes"
UNREADABLE_DATES = "quality/unreadable_dates"
DATE_KINDS = ("iso", "date")
DELIVERED = (*FACTS, APPROVALS)
# Bits in one of Spark's bitmaps, and in all those that are sent to every task together.
MAP_BITS = 32768
MOST_BITS = 1 << 27


def probably_among(rows: DataFrame, hashes: DataFrame, column: str, number: int | None = None) -> DataFrame:
    """The ``rows`` whose ``column`` is in ``hashes``, and a few others.

    Every task gets one bit for each remainder of the hashes, at most 32 MB in all. So most of the
    other rows are dropped where they are read, before a join would shuffle them. The hashes are
    counted first, unless their ``number`` is given.
    """
    bits = min(MOST_BITS, max(MAP_BITS, 8 * (hashes.count() if number is None else number)))
    place = F.pmod(column, F.lit(bits))
    maps = hashes.groupBy(F.bitmap_bucket_number(place).alias("map")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    # An array is read in place, where a binary value would be copied for every row.
    four_bytes = F.transform(F.sequence(F.lit(0), F.lit(MAP_BITS // 32 - 1)), lambda i: F.conv(F.hex(F.substring("bitmap", i * 4 + 1, F.lit(4))), 16, 10).cast("bigint"))
    maps = F.broadcast(maps.select("map", four_bytes.alias("words")))
    bit = F.bitmap_bit_position(place).cast("int")
    # The bytes of a word start at its highest, the bits of a byte at its lowest.
    place_in_word = 24 - F.floor(bit % 32 / 8) * 8 + bit % 8
    marked = rows.withColumn("map", F.bitmap_bucket_number(place)).join(maps, "map")
    return marked.where(F.getbit(F.get("words", F.floor(bit / 32).cast("int")), place_in_word.cast("int")) == 1).select(*rows.columns)


def row_differences(before: DataFrame, after: DataFrame) -> DataFrame:
    """The hashes of the distinct rows that ``after`` has more or fewer copies of, with the difference as ``copies_changed``.

    Two 64-bit hashes stand for a row, so only 16 bytes of each row are shuffled.
    """
    signed = [_keyed(df, after).select("hash_a", "hash_b", F.lit(sign).alias("sign")) for df, sign in ((before, -1), (after, 1))]
    differing = signed[0].unionByName(signed[1]).groupBy("hash_a", "hash_b").agg(F.sum("sign").alias("copies_changed"))
    return settle(differing.where("copies_changed <> 0"))


def _keyed(df: DataFrame, like: DataFrame) -> DataFrame:
    return df.select(*like.columns, row_fingerprint(like, 1).alias("hash_a"), row_fingerprint(like, 2).alias("hash_b"))


def changed_rows(before: DataFrame, after: DataFrame, differing: DataFrame, fewer: int, more: int) -> DataFrame:
    """The whole rows of ``row_differences``, with ``copies_changed``. ``fewer`` and ``more`` are the numbers of hashes with fewer and with more copies."""
    found = []
    for rows, side, number in ((before, "copies_changed < 0", fewer), (after, "copies_changed > 0", more)):
        own = differing.where(side)
        near = probably_among(_keyed(rows, after), own, "hash_a", number)
        found.append(near.join(own, ["hash_a", "hash_b"]).dropDuplicates(["hash_a", "hash_b"]))
    return found[0].unionByName(found[1]).select(*after.columns, "copies_changed")


def apply_delivery_changes(spark: SparkSession, read_raw, store: TableStore, names: tuple[str, ...] = DELIVERED) -> DataFrame:
    """Brings the stored raw tables up to date with a full delivery and stores what was added and removed.

    A table without changes isn't written. Of one with changes, the list of
    changes is stored first, then the table, each in one step. So after a stop, a table is
    as it was or up to date, and running again does the rest.
    """
    report = []
    for name in names:
        after = read_raw(name)
        table = f"raw/{name}"
        stored = store.exists(table)
        before = store.read(table) if stored else after.limit(0)
        differing = row_differences(before, after)
        change = F.col("copies_changed")
        added, removed, more, fewer = differing.agg(
            F.coalesce(F.sum(F.greatest(change, F.lit(0))), F.lit(0)),
            F.coalesce(F.sum(F.greatest(-change, F.lit(0))), F.lit(0)),
            F.count_if(change > 0),
            F.count_if(change < 0),
        ).first()
        if added or removed or not stored:
            store.write(changed_rows(before, after, differing, fewer, more), f"{CHANGES_AREA}/{name}")
            # Writing counts the rows, so the earlier table needn't be read for their number.
            rows_after = store.write(after, table)
        else:
            rows_after = before.count()
        report.append((name, rows_after - added + removed, rows_after, added, removed))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint")


def load_readable_extracts(spark: SparkSession, read_raw, store: TableStore, max_unreadable_share: float) -> DataFrame:
    """Stores each extract of facts as a raw table unless too large a share of its dates can't be read.

    The unreadable values are stored with their table, column and number of rows. A refused extract
    leaves its stored table as it was.
    """
    store.write(unmapped_value_report(CleanTables(read_raw), DATE_KINDS), UNREADABLE_DATES)
    unreadable = store.read(UNREADABLE_DATES).groupBy("table_name").agg(F.sum("row_count")).collect()
    unreadable = dict(map(tuple, unreadable))
    report = []
    for name, scope in UNMAPPED_SCOPE.items():
        dates = [trimmed(F.col(column)) for column, (kind, _) in scope.items() if kind in DATE_KINDS]
        present = reduce(lambda a, b: a + b, [F.count_if(text.isNotNull() & ~text.isin("", "NULL")) for text in dates])
        rows, values = read_raw(name).agg(F.count(F.lit(1)), present).first()
        bad = unreadable.get(name, 0)
        accepted = bad <= max_unreadable_share * values
        if accepted:
            store.write(read_raw(name), f"raw/{name}")
        report.append((name, rows, values, bad, int(accepted)))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, date_values bigint, unreadable_dates bigint, accepted int")
