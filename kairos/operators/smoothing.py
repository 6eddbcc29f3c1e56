"""Recursive smoothing (EMA and Wilder averages) as window expressions.

``y[t]`` is NULL until ``n`` values exist; at the n-th it is their plain mean;
after that ``y[t] = (1 - alpha) * y[t-1] + alpha * x[t]``.

A window cannot read its own previous output, and the one-pass closed form
overflows on long series. The recurrence is linear, so it is composed in
blocks of ``block`` bars (aligned to ``bar_idx``):

1. With ``r = 1 - alpha`` and ``u`` the seed on the seed row and ``alpha * x``
   after it (0 before), the in-block value is
   ``z[j] = r^j * running_sum(u * r^-j)`` for offset ``j`` in the block.
2. The value carried into block b is the fold ``carry * r^block + z_last``
   over the last ``z`` of every earlier block.
3. ``y = z + r^(j+1) * carry``.

Every smoothed series of one table shares the same blocks, so all of them
cost one extra sort; nothing leaves the JVM. A series is one window
partition, bounded by its bar count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Smoother:
    out: str          # output column
    source: str       # input column, non-NULL from ``start`` on
    length: int       # n
    alpha: float
    start: int = 0    # first bar_idx with a value


def add_smoothed(df: DataFrame, specs: list[Smoother], block: int = 256,
                 part: str = "symbol", order: str = "bar_idx") -> DataFrame:
    for s in specs:
        r = 1.0 - s.alpha
        if r > 0 and block * math.log(1.0 / r) > 600:
            raise ValueError(f"block {block} too long for alpha {s.alpha}")
    idx = F.col(order)
    w = Window.partitionBy(part).orderBy(order)
    wb = (Window.partitionBy(part, "_sm_blk").orderBy(order)
          .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    df = (df.withColumn("_sm_blk", F.floor(idx / F.lit(block)))
          .withColumn("_sm_off", idx - F.col("_sm_blk") * F.lit(block)))
    off = F.col("_sm_off")
    for s in specs:
        r = 1.0 - s.alpha
        seed_row = s.start + s.length - 1
        seed = F.avg(s.source).over(w.rowsBetween(-(s.length - 1), 0))
        u = (F.when(idx == seed_row, seed)
             .when(idx > seed_row, F.lit(s.alpha) * F.col(s.source))
             .otherwise(F.lit(0.0)))
        df = df.withColumn(f"_sm_u_{s.out}", u * F.pow(F.lit(r), -off))
    for s in specs:
        r = 1.0 - s.alpha
        df = df.withColumn(f"_sm_z_{s.out}",
                           F.pow(F.lit(r), off) * F.sum(f"_sm_u_{s.out}").over(wb))
    for s in specs:
        r = 1.0 - s.alpha
        r_block = r ** block
        seed_row = s.start + s.length - 1
        z = F.col(f"_sm_z_{s.out}")
        ends = F.collect_list(F.when(off == block - 1, z)).over(before)
        carry = F.aggregate(ends, F.lit(0.0), lambda acc, v: acc * F.lit(r_block) + v)
        df = df.withColumn(s.out, F.when(idx >= seed_row,
                                         z + F.pow(F.lit(r), off + 1) * carry))
    drop = ["_sm_blk", "_sm_off"] + [f"_sm_{p}_{s.out}" for s in specs for p in ("u", "z")]
    return df.drop(*drop)
