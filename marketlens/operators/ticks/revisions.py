"""Change detection for stored bars after an incremental load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from marketlens.functions.temporal import bucket_date
from marketlens.operators.ticks.selection import BUCKET_KEY, SESSION_KEY


def diff_bars(
    old_bars: DataFrame,
    new_bars: DataFrame,
    affected_sessions: DataFrame,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return every bar in either snapshot with its new values and its change type.

    The old values of ``compare_columns`` are included as ``*_before``. ``change`` is ``added``,
    ``removed``, ``rebuilt`` (in both snapshots and in ``affected_sessions``) or ``untouched``.
    """
    before_columns = [col(name).alias(f"{name}_before") for name in compare_columns]
    change_type = (
        when(isnull("was_there"), "added")
        .when(isnull("is_there"), "removed")
        .when(col("is_touched"), "rebuilt")
        .otherwise("untouched")
    )
    value_columns = [name for name in new_bars.columns if name not in BUCKET_KEY]
    return (
        new_bars.withColumn("is_there", lit(True))
        .join(
            old_bars.select(*BUCKET_KEY, *before_columns, lit(True).alias("was_there")),
            list(BUCKET_KEY),
            "full",
        )
        .withColumn("session_date", bucket_date())
        .join(
            affected_sessions.withColumn("is_touched", lit(True)),
            list(SESSION_KEY),
            "left",
        )
        .select(
            *BUCKET_KEY,
            change_type.alias("change"),
            *value_columns,
            *(f"{name}_before" for name in compare_columns),
        )
    )
