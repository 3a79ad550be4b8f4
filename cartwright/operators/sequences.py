"""Position, previous and next row within each key's ordered rows, without one task per key.

A window partitioned by the key sorts all rows of a key in one task, so a key holding a third
of the table makes one task hold a third of the table. Here the rows are range-partitioned on
(key, order) instead, so a large key is cut into pieces across partitions; each piece is
ranked on its own, and a small summary per piece (its row count, first and last row) carries
the position offset and the neighbours across piece boundaries. The per-key window then runs
over pieces, at most one per partition.

The pieces are written once to the shared checkpoint folder, so the call runs one job eagerly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwright.session import ensure_checkpoint_dir



def ordered_neighbours(df: DataFrame, keys: Sequence[str], order: str, carry: Sequence[str],
                       partitions: int | None = None) -> DataFrame:
    """``df`` with ``_pos`` (1-based position within its key by ``order``) and, for each
    column ``c`` in ``carry``, ``_prev_c`` and ``_next_c`` from the neighbouring rows.

    ``order`` must be unique within a key. Null keys form one key.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = list(keys)
    # Range bounds come from a sample, so piece ids are fixed once with a reliable checkpoint:
    # every later step (and any recomputation after a lost executor) sees the same pieces.
    ensure_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], F.col(order))
                .withColumn("_piece", F.spark_partition_id())
                .checkpoint())

    local = Window.partitionBy("_piece", *keys).orderBy(order)
    ranked = ranged.select(
        "*", F.row_number().over(local).alias("_local_pos"),
        *[F.lag(c).over(local).alias(f"_lprev_{c}") for c in carry],
        *[F.lead(c).over(local).alias(f"_lnext_{c}") for c in carry])

    values = F.struct(*[F.col(c) for c in carry])
    pieces = (ranged.groupBy("_piece", *keys)
                    .agg(F.count(F.lit(1)).alias("_rows"),
                         F.min_by(values, F.col(order)).alias("_first"),
                         F.max_by(values, F.col(order)).alias("_last")))
    across = Window.partitionBy(*keys).orderBy("_piece")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    bounds = pieces.select(
        F.col("_piece").alias("_b_piece"), *[F.col(k).alias(f"_b_{k}") for k in keys], "_rows",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
        F.lag("_last").over(across).alias("_before"),
        F.lead("_first").over(across).alias("_after"))

    cond = F.col("_piece") == F.col("_b_piece")
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_b_{k}"))
    joined = ranked.join(bounds, cond)
    first_in_piece = F.col("_local_pos") == 1
    last_in_piece = F.col("_local_pos") == F.col("_rows")
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_local_pos") + F.col("_offset")).alias("_pos"))
    for c in carry:
        out.append(F.when(first_in_piece, F.col("_before")[c]).otherwise(F.col(f"_lprev_{c}"))
                    .alias(f"_prev_{c}"))
        out.append(F.when(last_in_piece, F.col("_after")[c]).otherwise(F.col(f"_lnext_{c}"))
                    .alias(f"_next_{c}"))
    return joined.select(*out)
