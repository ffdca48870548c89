"""Joining on keys of which a few may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dealt(rows: DataFrame, facts: DataFrame, keys: list[str], by: list[str], *, busiest: int = 1000, parts: int = 64) -> DataFrame:
    """Inner join of ``rows`` with ``facts``, which has one row per key.

    ``facts`` also tells in ``uses`` how many rows have the key. The rows of the
    ``busiest`` keys are dealt to ``parts`` tasks each, by a hash of the columns ``by``,
    and their facts go to all of these tasks. Any other key holds less than one in
    ``busiest`` of all rows. Null keys match nothing.
    """
    top = facts.where(f"uses > {parts}").orderBy(F.desc("uses"), *keys).limit(busiest)
    top = F.broadcast(top.select(*keys, F.lit(parts).alias("_parts")))
    place = F.coalesce(F.pmod(F.xxhash64(*by), "_parts"), F.lit(0)).cast("int").alias("_part")
    places = F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")
    told = [c for c in facts.columns if c != "uses"]
    dealt = rows.join(top, keys, "left").select(*rows.columns, place)
    return dealt.join(facts.join(top, keys, "left").select(*told, places), [*keys, "_part"]).drop("_part")
