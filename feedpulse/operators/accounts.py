"""Filter and flag rows by account type: bot (seeded), uninstalled or organic.

ID lists grow with the user base, so they are joined and never collected. They may contain nulls
and duplicates. Pass ``per_user=True`` if the input is already aggregated by user: ``user_id``
cannot be skewed in that case, so hot key detection is skipped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit

from feedpulse.defaults import FIXED_BOT_IDS
from feedpulse.operators.frames import union_by_name
from feedpulse.operators.skew import fits_in_broadcast, join_lookup


def get_bot_ids(
    bot_accounts: DataFrame, fixed_ids: Sequence[int] = FIXED_BOT_IDS
) -> DataFrame:
    """Union the bot accounts and fixed IDs as ``user_id`` and ``is_fixed``, keeping duplicates."""
    fixed_ids_df = bot_accounts.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(fixed_ids)).cast("array<bigint>")), lit(True)
    )
    return bot_accounts.select("user_id", lit(False).alias("is_fixed")).union(
        fixed_ids_df
    )


def exclude_users(
    df: DataFrame, *id_dfs: DataFrame, per_user: bool = False
) -> DataFrame:
    """Drop rows whose ``user_id`` is in any of ``id_dfs``. Rows with a null ID are kept."""
    excluded_ids = union_by_name(id_df.select("user_id") for id_df in id_dfs)
    if fits_in_broadcast(excluded_ids):
        return df.join(broadcast(excluded_ids), "user_id", "left_anti")
    return _join_users(df, excluded_ids.distinct(), "left_anti", per_user)


def filter_to_users(
    df: DataFrame, user_ids: DataFrame, per_user: bool = False
) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``user_ids``."""
    return _join_users(df, user_ids.select("user_id").distinct(), "left_semi", per_user)


def flag_users(
    df: DataFrame, user_ids: DataFrame, flag_col: str, per_user: bool = False
) -> DataFrame:
    """Add a non-null boolean column indicating whether ``user_id`` is in ``user_ids``."""
    flagged_ids = user_ids.select("user_id").distinct().withColumn(flag_col, lit(True))
    return _join_users(df, flagged_ids, "left", per_user).withColumn(
        flag_col, col(flag_col).isNotNull()
    )


def drop_null_users(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``."""
    return df.where(col("user_id").isNotNull())


def max_per_user(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to one row per user, resolving conflicts with the maximum of each column."""
    max_exprs = (F.max(column).alias(column) for column in columns)
    return drop_null_users(df).groupBy("user_id").agg(*max_exprs)


def _join_users(df: DataFrame, users: DataFrame, how: str, per_user: bool) -> DataFrame:
    if per_user:
        return df.join(users, "user_id", how)
    return join_lookup(df, users, "user_id", how=how)
