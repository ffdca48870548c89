"""The fewest columns that identify a row of a table without a declared key.

A set of columns is a key if it tells any two different rows apart, so it must hold a column
out of every difference between two rows. The search keeps a list of differences, tries the
smallest sets that meet all of them, and learns new differences from the rows that such a set
confuses. Few sets are ever tried, and those that remain are all the smallest keys.

Rows that a set confuses agree in each of its columns. So rows are dealt once by one column,
and all sets that hold this column are tried on them together, part by part.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripkit.schemas import FILE_MONTH
from tripkit.sources import tables

#: Rows that one task compares at once.
ROWS = 200_000


def smallest_keys(rows: DataFrame, *, size: int = ROWS) -> list[tuple[str, ...]]:
    """Every smallest set of one or more columns in which no two different rows agree.

    Repeated rows are one row and null equals only null. A table without rows has no key.
    Tasks compare about ``size`` rows at once.
    """
    names = rows.columns
    rows = rows.toDF(*(f"c{k}" for k in range(len(names))))
    about = rows.agg(F.count("*"), *(F.approx_count_distinct(c) for c in rows.columns)).first()
    if not about[0]:
        return []
    differences = _first_differences(rows, size)
    proven: set[int] = set()
    while True:
        smallest = _smallest_meeting(differences, len(names))
        open_sets = [s for s in smallest if s not in proven]
        if not open_sets:
            return [tuple(c for k, c in enumerate(names) if s >> k & 1) for s in smallest]
        # Of the columns with many values, which deal rows evenly, the one that most sets hold saves most dealing.
        uses = [sum(s >> k & 1 for s in open_sets) for k in range(len(names))]
        values = [about[k + 1] if uses[k] else -1 for k in range(len(names))]
        by = max((k for k in range(len(names)) if 10 * values[k] >= max(values)), key=lambda k: (uses[k], values[k]))
        tried = [s for s in open_sets if s >> by & 1]
        found = _confused(rows, about[0], by, tried, differences, size)
        proven |= {s for s in tried if all(s & d for d in found)}
        differences |= found


def _smallest_meeting(differences: set[int], n: int, within: int = 0) -> list[int]:
    """All smallest sets, as bits, that hold the columns ``within`` and share a column with every difference."""
    hardest = sorted(differences, key=int.bit_count)
    free = [1 << k for k in range(n) if not within >> k & 1]
    for more in range(0 if within else 1, len(free) + 1):
        sets = np.array([within + sum(chosen) for chosen in combinations(free, more)], np.int64)
        for d in hardest:
            sets = sets[sets & d != 0]
            if not len(sets):
                break
        if len(sets):
            return sets.tolist()
    return []


def _first_differences(rows: DataFrame, size: int) -> set[int]:
    """Differences between rows that lie together: they rule out most sets before any rows are dealt."""
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        some, held = [], 0
        for batch in batches:
            if held < size:
                some.append(batch)
                held += len(batch)
        if held:
            yield _as_batch(_search(_codes(pa.Table.from_batches(some)), set(), 0))

    return {r[0] for r in rows.mapInArrow(learn, "difference long").distinct().collect()}


def _confused(rows: DataFrame, total: int, by: int, tried: list[int], known: set[int], size: int) -> set[int]:
    """In which columns rows differ that agree in all columns of a tried set, each of which holds column ``by``.

    Where very many rows share a value of that column, they are dealt anew for each set, by all its columns.
    """
    parts = -(-total // size)
    part = F.pmod(F.xxhash64(f"c{by}"), F.lit(parts))
    full = [r[0] for r in rows.groupBy(part.alias("part")).count().where(f"count > {4 * size}").collect()]
    crowded = part.isin(full) if full else F.lit(False)
    dealt = rows.where(~crowded).select("*", part.alias("part"), F.lit(0).cast("long").alias("tried"))
    if full:
        each = F.explode(F.array(*(
            F.struct(F.xxhash64(F.lit(s), *(c for k, c in enumerate(rows.columns) if s >> k & 1)).alias("part"), F.lit(s).cast("long").alias("tried"))
            for s in tried
        )))
        again = rows.where(crowded).distinct().select("*", each.alias("at")).select(*rows.columns, "at.part", "at.tried")
        again = again.withColumn("part", F.pmod("part", F.lit(parts)) * len(tried) + F.array_position(F.lit(tried), F.col("tried")) + parts)
        dealt = dealt.union(again)

    def compare(together: pa.Table) -> pa.Table:
        only = together["tried"][0].as_py()
        codes = _codes(together.drop_columns(["part", "tried"]))
        found = _differences(codes, only) if only else _search(codes, known, 1 << by)
        return pa.Table.from_batches([_as_batch(found)])

    return {r[0] for r in dealt.groupBy("part").applyInArrow(compare, "difference long").distinct().collect()}


def _search(codes: np.ndarray, known: set[int], within: int) -> set[int]:
    """Differences that rule out every set which holds ``within``, is smaller than the smallest keys of these rows, or as small and no key."""
    found: set[int] = set()
    passed: set[int] = set()
    while True:
        tried = [s for s in _smallest_meeting(known | found, len(codes), within) if s not in passed]
        if not tried:
            return found
        for s in tried:
            if all(s & d for d in found):
                new = _differences(codes, s)
                found |= new
                if not new:
                    passed.add(s)


def _codes(rows: pa.Table) -> np.ndarray:
    """Different rows only, as whole numbers: a line for each column, where equal values have equal numbers."""
    lines = []
    for column in rows.columns:
        values = column.combine_chunks()
        if pa.types.is_floating(values.type):
            # Minus zero is zero, and there is one NaN.
            values = pc.if_else(pc.is_nan(values), pa.scalar(float("nan"), values.type), pc.add(values, pa.scalar(0, values.type)))
        lines.append(values.dictionary_encode(null_encoding="encode").indices.to_numpy().astype(np.int64))
    codes = np.stack(lines)
    return codes[:, np.unique(_joint(codes, (1 << len(codes)) - 1), return_index=True)[1]]


def _joint(codes: np.ndarray, columns: int) -> np.ndarray:
    """One number for each row, equal where rows agree in all the columns."""
    joint, room = np.zeros(codes.shape[1], np.int64), 1
    for k, line in enumerate(codes):
        if columns >> k & 1:
            values = int(line.max()) + 1
            if room * values >= 1 << 62:
                joint = np.unique(joint, return_inverse=True)[1]
                room = int(joint.max()) + 1
            joint, room = joint * values + line, room * values
    return joint


def _differences(codes: np.ndarray, tried: int) -> set[int]:
    """In which columns neighbours differ among the rows that agree in all columns of a set; none if it is a key."""
    joint = _joint(codes, tried)
    order = np.argsort(joint)
    same = np.flatnonzero(joint[order[1:]] == joint[order[:-1]])
    a, b = codes[:, order[same]], codes[:, order[same + 1]]
    bits = np.zeros(len(same), np.int64)
    for k in range(len(codes)):
        bits |= (a[k] != b[k]).astype(np.int64) << k
    return set(np.unique(bits).tolist())


def _as_batch(differences: set[int]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(sorted(differences), pa.int64())], ["difference"])


def run_smallest_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest keys of the yellow trips, whichever month file brought them."""
    keys = smallest_keys(tables.yellow_trips(spark, folder).drop(FILE_MONTH))
    return spark.createDataFrame([(",".join(key), len(key)) for key in keys], "key_columns string, size int")
