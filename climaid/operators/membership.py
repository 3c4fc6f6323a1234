"""Joins against lookups: key lists, share tables.

Lookups are joined without a broadcast hint: Spark's planner broadcasts a side only
when its estimated size is under ``spark.sql.autoBroadcastJoinThreshold``, and
adaptive execution re-plans with the measured size of each shuffle; beyond that the
join is a shuffle join.  The statistics aggregate the large side first wherever they
allow it (per agreement and year, per partner and year), so a shuffle join never
sees a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def join_lookup(
    big: DataFrame,
    lookup: DataFrame,
    on: Column,
    how: str,
) -> DataFrame:
    """Join ``big`` to ``lookup`` with the lookup on the build side.

    Only joins whose build side may be the right side (inner, left outer, left semi,
    left anti) are accepted, so the planner can broadcast the lookup when its size
    allows; otherwise the join shuffles both sides on the key.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type for a lookup: {how}")
    return big.join(lookup, on, how)


def _key_set(keys: DataFrame, key: str, alias: str) -> DataFrame:
    # No distinct: repeated entries on the build side of a semi or anti join change
    # nothing, and skipping it saves a shuffle of the list.
    return keys.select(F.col(key).alias(alias))


def keep_listed(
    df: DataFrame,
    key: str,
    keys: DataFrame,
    key_in_list: str = "agreement_number",
) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals an entry of the list.

    Equality is exact and null-safe: a null key is listed only if the list holds a
    null.  Repeated list entries change nothing (semi join over distinct keys).
    """
    listed = _key_set(keys, key_in_list, "_listed_key")
    return join_lookup(df, listed, F.col(key).eqNullSafe(F.col("_listed_key")), "left_semi")


def drop_listed(
    df: DataFrame,
    key: str,
    keys: DataFrame,
    key_in_list: str = "agreement_number",
    only_where: Column | None = None,
) -> DataFrame:
    """Rows of ``df`` except those whose ``key`` is listed (null-safe, exact).

    With ``only_where`` the exclusion applies to rows meeting that condition only,
    e.g. listed agreements are dropped from a cut-over year on.
    """
    listed = _key_set(keys, key_in_list, "_listed_key")
    cond = F.col(key).eqNullSafe(F.col("_listed_key"))
    if only_where is not None:
        cond = cond & only_where
    return join_lookup(df, listed, cond, "left_anti")
