"""Re-keying a changing table, with retractions.

When a user's current colour changes, the count of the old colour must
fall and the count of the new one rise. ``regroup_table`` turns each change
of a keyed table into a retraction row for the old group and an addition
row for the new one; ``count_table_groups`` folds those rows into counts
that can fall as well as rise, an emptied group staying at 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logfold.operators.scan import Running, running_aggregate


def regroup_table(
    updates: DataFrame,
    key: str,
    group: str,
    order: tuple[str, ...] = ("partition", "offset"),
    bucket_width: int | None = None,
) -> DataFrame:
    """Retraction and addition rows for every update of a keyed table.

    ``updates`` holds one row per update (``key`` gets ``group``) with the
    ``order`` columns. Each update gives, when the key had a group ``p``
    before, a row ``(step 0, p, delta -1)``, then ``(step 1, new group,
    delta +1)``, also when the group is unchanged. A null group deletes
    the key: only the retraction is emitted. Updates with a null key are
    skipped. The previous group is found with a bucketed running aggregate,
    so a key with very many updates is spread over many tasks.
    """
    kw = {} if bucket_width is None else {"bucket_width": bucket_width}
    with_prev = running_aggregate(
        updates.filter(F.col(key).isNotNull()).select(key, group, *order),
        [key], list(order), {"_prev": Running("previous", group)}, **kw,
    )
    retract = F.struct(F.lit(0).alias("step"), F.col("_prev").alias(group), F.lit(-1).alias("delta"))
    add = F.struct(F.lit(1).alias("step"), F.col(group).alias(group), F.lit(1).alias("delta"))
    rows = F.filter(F.array(retract, add), lambda r: r[group].isNotNull())
    return with_prev.select(*order, F.inline(rows))


def count_table_groups(deltas: DataFrame, group: str, name: str = "n") -> DataFrame:
    """Current size of each group from retraction and addition rows.

    A group whose members all left stays with ``n = 0``.
    """
    return deltas.groupBy(group).agg(F.sum("delta").cast("bigint").alias(name))
