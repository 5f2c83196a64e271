"""Salted equi-joins for skewed join keys.

Adaptive query execution splits partitions by byte size. It cannot detect a key whose few rows fan
out in the join, nor help when one side comes directly from an aggregation. These joins count the
keys first and salt only the hot ones. They read their inputs twice, so checkpoint expensive inputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rasterloom.functions.sql import aggregate
from rasterloom.runtime import checkpoint_with_metrics, get_parallelism

ROWS_PER_SALT_BUCKET = 1000
MAX_BROADCAST_KEYS = 4_000_000

# Cap the number of salted keys per task to bound the broadcast size. Any key beyond the cap
# accounts for less than an eighth of the average task's workload.
_HOT_KEYS_PER_TASK = 8


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a table with one row per key. ``row_id`` is SQL that identifies rows of ``df``."""
    hot_keys = _find_hot_keys(aggregate(df, keys, load="count(*)", split_left="true"))
    left = _add_salt(df, hot_keys, keys, _single_salt_sql(row_id))
    right = _add_salt(lookup_df, hot_keys, keys, "sequence(0, pieces - 1)")
    return left.join(right.hint("merge"), [*keys, "salt"], how).drop("salt")


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], left_id: str, right_id: str
) -> DataFrame:
    """Inner join that salts the larger side of each hot key and replicates the smaller side."""
    tagged_keys = left.selectExpr(*keys, "true AS on_left").union(
        right.selectExpr(*keys, "false")
    )
    n_left = "count_if(on_left)"
    n_right = "count_if(NOT on_left)"
    hot_keys = _find_hot_keys(
        aggregate(
            tagged_keys,
            keys,
            load=f"1D * {n_left} * {n_right}",
            split_left=f"{n_left} >= {n_right}",
        )
    )
    all_salts = "sequence(0, pieces - 1)"
    left = _add_salt(
        left,
        hot_keys,
        keys,
        f"if(split_left, {_single_salt_sql(left_id)}, {all_salts})",
    )
    right = _add_salt(
        right,
        hot_keys,
        keys,
        f"if(split_left, {all_salts}, {_single_salt_sql(right_id)})",
    )
    return left.join(right.hint("merge"), [*keys, "salt"]).drop("salt")


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop rows whose numeric ``key`` is not in ``keys_df``, using a broadcast semi join.

    This avoids a shuffle, but only applies if ``keys_df`` has at most ``max_keys`` rows. Otherwise
    ``df`` is returned unfiltered, so the caller must still perform the join later.
    """
    keys, metrics = checkpoint_with_metrics(keys_df.select(key), size="count(*)")
    return (
        df
        if metrics["size"] > max_keys
        else df.join(F.broadcast(keys), key, "left_semi")
    )


def _find_hot_keys(key_loads: DataFrame) -> DataFrame:
    """Return the keys to salt, with the number of salt buckets for each in ``pieces``."""
    parallelism = get_parallelism(key_loads.sparkSession)
    return F.broadcast(
        key_loads.where(f"load > {ROWS_PER_SALT_BUCKET}")
        .orderBy(F.desc("load"), *key_loads.columns)
        .limit(_HOT_KEYS_PER_TASK * parallelism)
        .selectExpr(
            "* EXCEPT (load)",
            f"int(least(ceil(load / {ROWS_PER_SALT_BUCKET}), {4 * parallelism})) AS pieces",
        )
    )


def _single_salt_sql(row_id: str) -> str:
    return f"array(pmod(hash({row_id}), pieces))"


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salts_sql: str
) -> DataFrame:
    return df.join(hot_keys, list(keys), "left").selectExpr(
        "* EXCEPT (pieces, split_left)",
        f"explode(if(pieces IS NULL, array(0), {salts_sql})) AS salt",
    )
