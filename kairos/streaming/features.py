"""Indicators kept current per symbol from the stream of published bars.

``applyInPandasWithState`` keeps, per symbol, its bar series and the
per-bar smoother values. A micro-batch's new or corrected bars are merged
into that state; indicators are recomputed only from the earliest changed
bar on, continuing the smoothers from their stored values. Withdrawn bars leave the
series, and stay in the tables as deleted rows. Updated rows are merged into the feature table by (symbol, ts) and also written to a
change folder keyed by batch id, which feeds the signal stream.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kairos.functions.expressions import symbol_slug
from kairos.params import INT_COLUMNS, IndicatorParams
from kairos.session import ship_package
from kairos.sources.merge import merge_into, read_or_empty
from kairos.streaming.bars import BAR_SCHEMA
from kairos.streaming.indicators_state import OUTPUT, recompute

SERIES = ("open", "high", "low", "close", "volume", "_ema_off", "_avg_gain", "_avg_loss", "atr")
STATE_SCHEMA = T.StructType(
    [T.StructField("ts_us", T.ArrayType(T.LongType()))]
    + [T.StructField(c, T.ArrayType(T.DoubleType())) for c in SERIES])
FEATURE_SCHEMA = T.StructType(
    [T.StructField("symbol", T.StringType()), T.StructField("ts", T.TimestampType()),
     T.StructField("bar_idx", T.LongType())]
    + [T.StructField(c, T.IntegerType() if c in INT_COLUMNS else T.DoubleType()) for c in OUTPUT]
    + [T.StructField("deleted", T.BooleanType())])
STORED_FEATURES = T.StructType(FEATURE_SCHEMA.fields + [T.StructField("symbol_slug", T.StringType())])


def _utc(ts: pd.Series) -> pd.Series:
    ts = pd.to_datetime(ts)
    if ts.dt.tz is None:
        return ts.dt.tz_localize("UTC")
    return ts.dt.tz_convert("UTC")


def _update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    (symbol,) = key
    # Several change files may arrive together: the newest version of a bar wins.
    new = (pd.concat(list(batches), ignore_index=True)
           .sort_values("batch_id", kind="stable"))
    if state.exists:
        stored = state.get
        prev = pd.DataFrame({"ts": pd.to_datetime(pd.Series(stored[0], dtype="int64"), unit="us", utc=True)})
        for i, c in enumerate(SERIES, start=1):
            prev[c] = np.array(stored[i], dtype=float)
    else:
        prev = pd.DataFrame({"ts": pd.Series([], dtype="datetime64[ns, UTC]")})
        for c in SERIES:
            prev[c] = np.array([], dtype=float)
    new = new.assign(ts=_utc(new["ts"])).drop_duplicates("ts", keep="last")
    values = ["ts", "open", "high", "low", "close", "volume"]
    merged = (pd.concat([prev.loc[~prev["ts"].isin(new["ts"]), values], new.loc[~new["deleted"].astype(bool), values]], ignore_index=True)
              .sort_values("ts", kind="stable").reset_index(drop=True))
    first = int((merged["ts"] < new["ts"].min()).sum())
    # Positions before ``first`` are unchanged, so the stored smoothers still hold there.
    prev_aligned = prev.set_index("ts").reindex(merged["ts"]).reset_index()
    ind = recompute(merged, prev_aligned, first, IndicatorParams())
    values = [[int(x.value // 1000) for x in merged["ts"]]]
    for c in SERIES:
        src = merged[c] if c in merged else ind[c]
        values.append([None if pd.isna(x) else float(x) for x in src])
    state.update(tuple(values))
    out = ind.iloc[first:].copy()
    out.insert(0, "symbol", symbol)
    out["ts"] = merged["ts"].iloc[first:].to_numpy()
    out["deleted"] = False
    names = [f.name for f in FEATURE_SCHEMA.fields]
    yield out[names]
    gone = new.loc[new["deleted"].astype(bool), ["ts"]]
    if len(gone):
        yield gone.assign(symbol=symbol, deleted=True).reindex(columns=names)


def _paths(root: str) -> dict[str, str]:
    return {n: f"{root}/{n}" for n in ("features", "changes", "checkpoint")}


def _sink(df: DataFrame, batch_id: int, root: str) -> None:
    spark = df.sparkSession
    p = _paths(root)
    rows = df.withColumn("symbol_slug", symbol_slug("symbol")).persist()
    if rows.limit(1).count() == 0:
        rows.unpersist()
        return
    merge_into(spark, p["features"], rows, ["symbol", "ts"], ["symbol_slug"], STORED_FEATURES)
    (rows.drop("symbol_slug").withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").parquet(f"{p['changes']}/batch_id={batch_id}"))
    rows.unpersist()


def run_feature_stream(spark: SparkSession, bar_changes: str, root: str):
    """Consume every published bar change now available and return the query."""
    ship_package(spark)
    p = _paths(root)
    change_schema = T.StructType(BAR_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
    src = spark.readStream.schema(change_schema).parquet(bar_changes)
    updates = (src.select("symbol", "ts", "bar_idx", "open", "high", "low", "close", "volume", "deleted", "batch_id")
               .groupBy("symbol")
               .applyInPandasWithState(_update, FEATURE_SCHEMA, STATE_SCHEMA, "update",
                                       GroupStateTimeout.NoTimeout))
    query = (updates.writeStream.outputMode("update")
             .foreachBatch(lambda df, bid: _sink(df, bid, root))
             .option("checkpointLocation", p["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return read_or_empty(spark, _paths(root)["features"], STORED_FEATURES).filter("NOT deleted").drop("deleted", "symbol_slug")


def change_dir(root: str) -> str:
    return _paths(root)["changes"]
