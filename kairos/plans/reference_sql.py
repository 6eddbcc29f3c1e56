"""Reference SQL (DuckDB dialect) stating what the bar, indicator and report
queries return, over the landed tables registered as views under their
names. Tests compare each query with its statement.

Shared common table expressions come first; each statement is complete.
"""

from kairos.params import FEATURES

SETTLED = """settled AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY batch_no DESC) AS rn
    FROM ohlcv_candles) WHERE rn = 1)"""

TF_SECONDS = """CAST(CASE timeframe WHEN '1m' THEN 60 WHEN '5m' THEN 300 WHEN '15m' THEN 900
  WHEN '1h' THEN 3600 WHEN '4h' THEN 14400 WHEN '1d' THEN 86400 END AS BIGINT)"""

BARS = SETTLED + """,
bucketed AS (
  SELECT symbol, to_timestamp(floor(epoch(ts) / 14400) * 14400) AS ts,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high,
         min(low) AS low, arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
         coalesce(sum(volume), 0) AS volume
  FROM settled WHERE """ + TF_SECONDS + """ <= 14400 GROUP BY 1, 2),
bars AS (
  SELECT symbol, ts, row_number() OVER (PARTITION BY symbol ORDER BY ts) - 1 AS bar_idx,
         open, high, low, close, volume
  FROM bucketed
  WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL)"""

# Non-recursive indicators and labels on the 4h bars.
IND = """,
ind0 AS (
  SELECT *,
    close / nullif(lag(close, 1) OVER w, 0) - 1 AS price_change_1,
    close / nullif(lag(close, 5) OVER w, 0) - 1 AS price_change_5,
    close - lag(close, 10) OVER w AS momentum_10,
    close - lag(close, 20) OVER w AS momentum_20,
    CASE WHEN bar_idx >= 9 THEN (close - min(low) OVER w10)
         / nullif(max(high) OVER w10 - min(low) OVER w10, 0) END AS range_position,
    volume / nullif(lag(volume, 1) OVER w, 0) - 1 AS volume_change,
    CASE WHEN bar_idx >= 9 THEN avg(volume) OVER w10 END AS volume_sma_10,
    CASE WHEN high > lag(high, 1) OVER w THEN 1 ELSE 0 END AS higher_highs,
    CASE WHEN low < lag(low, 1) OVER w THEN 1 ELSE 0 END AS lower_lows,
    CASE WHEN count(*) OVER f12 = 12 THEN max(high) OVER f12 / nullif(close, 0) - 1 END AS fwd_max_up,
    CASE WHEN count(*) OVER f12 = 12 THEN min(low) OVER f12 / nullif(close, 0) - 1 END AS fwd_max_down
  FROM bars
  WINDOW w AS (PARTITION BY symbol ORDER BY bar_idx),
         w10 AS (PARTITION BY symbol ORDER BY bar_idx ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         f12 AS (PARTITION BY symbol ORDER BY bar_idx ROWS BETWEEN 1 FOLLOWING AND 12 FOLLOWING)),
ind AS (
  SELECT *,
    volume_sma_10 / nullif(lag(volume_sma_10, 1) OVER (PARTITION BY symbol ORDER BY bar_idx), 0) - 1
      AS volume_trend,
    CASE WHEN price_change_1 > 0 AND volume_change < 0 THEN 1 ELSE 0 END AS pv_divergence
  FROM ind0)"""
SIMPLE = BARS + IND

# Recursive smoothers: EMA of close (n = 200), Wilder averages of gain, loss
# and true range (n = 14), each seeded with the plain mean of its first n values.
SMOOTH = """,
steps AS (
  SELECT *,
    CASE WHEN bar_idx >= 1 THEN greatest(close - lag(close) OVER w, 0) END AS gain,
    CASE WHEN bar_idx >= 1 THEN greatest(lag(close) OVER w - close, 0) END AS loss,
    CASE WHEN bar_idx >= 1 THEN greatest(high - low, abs(high - lag(close) OVER w),
                                         abs(low - lag(close) OVER w)) END AS tr,
    avg(close) OVER (PARTITION BY symbol ORDER BY bar_idx ROWS BETWEEN 199 PRECEDING AND CURRENT ROW) AS c200
  FROM bars WINDOW w AS (PARTITION BY symbol ORDER BY bar_idx)),
seeded AS (
  SELECT *,
    avg(gain) OVER s14 AS g14, avg(loss) OVER s14 AS l14, avg(tr) OVER s14 AS t14
  FROM steps WINDOW s14 AS (PARTITION BY symbol ORDER BY bar_idx ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)),
ema AS (
  SELECT symbol, bar_idx, c200 AS ema_200 FROM seeded WHERE bar_idx = 199
  UNION ALL
  SELECT s.symbol, s.bar_idx, (1 - 2e0 / 201) * e.ema_200 + (2e0 / 201) * s.close
  FROM ema e JOIN seeded s ON s.symbol = e.symbol AND s.bar_idx = e.bar_idx + 1),
wilder AS (
  SELECT symbol, bar_idx, g14 AS g, l14 AS l, t14 AS atr FROM seeded WHERE bar_idx = 14
  UNION ALL
  SELECT s.symbol, s.bar_idx, (13e0 / 14) * w.g + (1e0 / 14) * s.gain,
         (13e0 / 14) * w.l + (1e0 / 14) * s.loss, (13e0 / 14) * w.atr + (1e0 / 14) * s.tr
  FROM wilder w JOIN seeded s ON s.symbol = w.symbol AND s.bar_idx = w.bar_idx + 1),
smooth AS (
  SELECT b.symbol, b.ts, b.bar_idx, b.close, e.ema_200,
         CASE WHEN b.close > e.ema_200 THEN 1 ELSE -1 END AS ema_trend,
         (b.close - e.ema_200) / nullif(e.ema_200, 0) AS price_vs_ema,
         100 * w.g / nullif(w.g + w.l, 0) AS rsi_14, w.atr,
         w.atr / nullif(lag(w.atr, 5) OVER (PARTITION BY b.symbol ORDER BY b.bar_idx), 0) - 1
           AS volatility_change
  FROM bars b LEFT JOIN ema e USING (symbol, bar_idx) LEFT JOIN wilder w USING (symbol, bar_idx))"""
SMOOTHED = BARS + SMOOTH


def _simple(col: str) -> str:
    return f"WITH {SIMPLE} SELECT symbol, ts, bar_idx, {col} FROM ind"


def _smooth(col: str, alias: str | None = None) -> str:
    return f"WITH RECURSIVE {SMOOTHED} SELECT symbol, ts, bar_idx, {col}{' AS ' + alias if alias else ''} FROM smooth"


CANDLE_APPEND_SQL = f"WITH {SETTLED} SELECT * FROM settled"
OHLCV_RESAMPLE_SQL = f"WITH {BARS} SELECT * FROM bars"

MULTI_TIMEFRAME_SQL = f"""WITH {SETTLED},
widths(width, secs) AS (VALUES ('1h', 3600), ('1d', 86400)),
fanned AS (
  SELECT s.*, w.width, to_timestamp(floor(epoch(s.ts) / w.secs) * w.secs) AS bucket
  FROM settled s JOIN widths w ON ({TF_SECONDS.replace('timeframe', 's.timeframe')}) <= w.secs),
agg AS (
  SELECT symbol, width, bucket AS ts,
         arg_min(open, ts) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high,
         min(low) AS low, arg_max(close, ts) FILTER (WHERE close IS NOT NULL) AS close,
         coalesce(sum(volume), 0) AS volume
  FROM fanned GROUP BY 1, 2, 3)
SELECT symbol, width, ts, row_number() OVER (PARTITION BY symbol, width ORDER BY ts) - 1 AS bar_idx,
       open, high, low, close, volume
FROM agg WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL"""

PRICE_CHANGE_1_SQL = _simple("price_change_1")
PRICE_CHANGE_5_SQL = _simple("price_change_5")
MOMENTUM_10_SQL = _simple("momentum_10")
MOMENTUM_20_SQL = _simple("momentum_20")
RANGE_POSITION_SQL = _simple("range_position")
VOLUME_CHANGE_SQL = _simple("volume_change")
VOLUME_SMA_10_SQL = _simple("volume_sma_10")
VOLUME_TREND_SQL = _simple("volume_trend")
HIGHER_HIGHS_SQL = _simple("higher_highs")
LOWER_LOWS_SQL = _simple("lower_lows")
PV_DIVERGENCE_SQL = _simple("pv_divergence")
FWD_MAX_UP_SQL = _simple("fwd_max_up")
FWD_MAX_DOWN_SQL = _simple("fwd_max_down")
EMA_200_SQL = _smooth("ema_200")
EMA_TREND_SQL = _smooth("ema_trend")
PRICE_VS_EMA_SQL = _smooth("price_vs_ema")
RSI_14_SQL = _smooth("rsi_14")
ATR_14_SQL = _smooth("atr")
VOLATILITY_CHANGE_SQL = _smooth("volatility_change")

LOOKBACK_FILTER_SQL = f"""WITH {SETTLED} SELECT * FROM settled
WHERE ts >= TIMESTAMPTZ '2024-07-01 18:00:00+00' AND ts < TIMESTAMPTZ '2024-10-01 00:00:00+00'"""

INGEST_CURSOR_SQL = f"""WITH {SETTLED}
SELECT symbol, timeframe, count(*) AS n_candles, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(epoch_ms(max(ts)) + 1000 * ({TF_SECONDS}) AS BIGINT) AS next_since_ms
FROM settled GROUP BY symbol, timeframe"""

CANDLE_QUALITY_SQL = f"""WITH {SETTLED}
SELECT symbol, ts, CASE
  WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR volume IS NULL THEN 'null_value'
  WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price'
  WHEN volume < 0 THEN 'negative_volume'
  WHEN high < greatest(open, close) OR low > least(open, close) THEN 'inconsistent_range'
  END AS reason
FROM settled"""

LATE_CANDLE_SQL = f"""WITH {SETTLED},
lags AS (SELECT symbol, epoch_us(fetched_at) - epoch_us(ts) - 1000000 * ({TF_SECONDS}) AS lag_us FROM settled)
SELECT symbol, count(*) AS n_candles, count(*) FILTER (WHERE lag_us > 3600000000) AS n_late,
       CAST(floor(max(lag_us) / 1000000) AS BIGINT) AS max_lag_seconds
FROM lags GROUP BY symbol"""

CANDLE_REVISION_SQL = """WITH per_key AS (
  SELECT symbol, ts, count(*) AS n, count(DISTINCT batch_no) AS nb FROM ohlcv_candles GROUP BY 1, 2),
whole AS (SELECT symbol, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM ohlcv_candles) GROUP BY 1)
SELECT p.symbol, sum(n) AS n_rows, count(*) AS n_keys, count(*) FILTER (WHERE nb >= 2) AS n_revised,
       sum(n) - any_value(w.n_distinct) AS n_exact_copies
FROM per_key p JOIN whole w USING (symbol) GROUP BY p.symbol"""

CANDLE_GAP_SQL = f"""WITH {SETTLED},
g AS (SELECT symbol, timeframe, ts, {TF_SECONDS} AS tf,
        (epoch(ts) - epoch(lag(ts) OVER (PARTITION BY symbol ORDER BY ts))) / ({TF_SECONDS}) - 1 AS gap
      FROM settled)
SELECT symbol, any_value(timeframe) AS timeframe, min(ts) AS first_ts, max(ts) AS last_ts,
       CAST((epoch(max(ts)) - epoch(min(ts))) / any_value(tf) + 1 AS BIGINT) AS expected,
       count(*) AS present,
       CAST((epoch(max(ts)) - epoch(min(ts))) / any_value(tf) + 1 AS BIGINT) - count(*) AS missing,
       CAST(coalesce(greatest(max(gap), 0), 0) AS BIGINT) AS longest_gap_slots
FROM g GROUP BY symbol"""

INSTRUMENT_COVERAGE_SQL = """WITH syms AS (
  SELECT symbol FROM instruments UNION SELECT symbol FROM ohlcv_candles UNION SELECT symbol FROM candle_pages),
c AS (SELECT c.symbol, count(*) AS n,
        count(*) FILTER (WHERE i.symbol IS NOT NULL AND (c.ts < i.listed_at
                         OR (i.delisted_at IS NOT NULL AND c.ts >= i.delisted_at))) AS outside
      FROM ohlcv_candles c LEFT JOIN instruments i USING (symbol) GROUP BY 1),
p AS (SELECT symbol, count(*) AS n FROM candle_pages GROUP BY 1)
SELECT s.symbol, i.symbol IS NOT NULL AS listed, coalesce(c.n, 0) AS n_candle_rows,
       coalesce(p.n, 0) AS n_pages, coalesce(c.outside, 0) AS candles_outside_listing
FROM syms s LEFT JOIN instruments i USING (symbol) LEFT JOIN c USING (symbol) LEFT JOIN p USING (symbol)"""

SYMBOL_SLUG_SQL = "SELECT symbol, replace(replace(symbol, '/', '_'), ':', '_') AS symbol_slug FROM instruments"

REQUEST_RESOLUTION_SQL = """WITH r AS (
  SELECT *, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS norm FROM analog_requests)
SELECT r.request_id, r.symbol AS typed, i.symbol AS resolved,
       row_number() OVER (PARTITION BY r.norm, r.as_of, r.k ORDER BY r.requested_at, r.request_id) > 1
         AS is_repeat
FROM r LEFT JOIN instruments i ON i.symbol = r.norm"""

# The feature table, the per-symbol scaler over gold rows, scaled vectors,
# the registered queries (100 newest bars with all search features) and the
# library (gold rows). Feature positions follow the search vector order.
_F = list(FEATURES)
_VEC = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in _F) + "]"
_SCALED = "[" + ", ".join(f"(CAST({c} AS DOUBLE) - m{i}) / s{i}" for i, c in enumerate(_F)) + "]"
_FIT = ", ".join(f"avg(CAST({c} AS DOUBLE)) AS m{i}, CASE WHEN stddev_pop(CAST({c} AS DOUBLE)) = 0 "
                 f"THEN 1 ELSE stddev_pop(CAST({c} AS DOUBLE)) END AS s{i}" for i, c in enumerate(_F))
_HAS = " AND ".join(f"{c} IS NOT NULL" for c in _F)
_GOLD_COLS = ("ema_200", "atr", "fwd_max_up", "fwd_max_down")

FEATURE_TABLE = BARS + IND + SMOOTH + f""",
feat AS (
  SELECT i.symbol, i.ts, i.bar_idx, i.open, i.high, i.low, i.close, i.volume, s.ema_200, s.ema_trend,
         s.price_vs_ema, i.price_change_1, i.price_change_5, i.momentum_10, i.momentum_20, s.rsi_14,
         s.atr, s.volatility_change, i.range_position, i.volume_change, i.volume_trend,
         i.higher_highs, i.lower_lows, i.pv_divergence, i.fwd_max_up, i.fwd_max_down
  FROM ind i JOIN smooth s USING (symbol, bar_idx)),
marked AS (
  SELECT *, ({_HAS}) AS has_features,
         ({_HAS} AND {" AND ".join(f"{c} IS NOT NULL" for c in _GOLD_COLS)}) AS is_gold,
         CASE WHEN ema_trend = 1 THEN 'LONG' ELSE 'SHORT' END AS regime
  FROM feat),
scaler AS (SELECT symbol, {_FIT} FROM marked WHERE is_gold GROUP BY symbol),
scaled AS (
  SELECT m.*, {_VEC} AS vec, {_SCALED} AS svec
  FROM marked m JOIN scaler USING (symbol) WHERE has_features),
library AS (
  SELECT symbol, regime, ts, bar_idx, svec AS vec, close, fwd_max_up, fwd_max_down
  FROM scaled WHERE is_gold),
registered AS (
  SELECT symbol, regime, query_ts, q_bar_idx, qvec FROM (
    SELECT symbol, regime, ts AS query_ts, bar_idx AS q_bar_idx, svec AS qvec,
           row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) AS n
    FROM scaled) WHERE n <= 100)"""

# Squared distance summed position by position, in vector order.
_DIST = " + ".join(f"(q.qvec[{i + 1}] - l.vec[{i + 1}]) * (q.qvec[{i + 1}] - l.vec[{i + 1}])"
                   for i in range(len(_F)))


def _matches(queries: str, k: int, same_regime: bool = True, embargo: int | None = 12) -> str:
    """Ranked matches of the named query CTE (symbol, regime, query_ts, q_bar_idx, qvec)."""
    cond = ["l.symbol = q.symbol"]
    if same_regime:
        cond.append("l.regime = q.regime")
    if embargo is not None:
        cond.append(f"l.bar_idx + {embargo} <= q.q_bar_idx")
    return f"""SELECT * FROM (
    SELECT q.symbol, q.regime, q.query_ts, l.ts, l.bar_idx, {_DIST} AS similarity_score,
           l.close, l.fwd_max_up, l.fwd_max_down
    FROM {queries} q JOIN library l ON {" AND ".join(cond)})
  QUALIFY row_number() OVER (PARTITION BY symbol, query_ts ORDER BY similarity_score, ts) <= {k}"""


def _ranked(queries: str, k: int, **kw) -> str:
    return f"""SELECT *, CAST(row_number() OVER (PARTITION BY symbol, query_ts
                                         ORDER BY similarity_score, ts) AS INTEGER) AS rank
  FROM ({_matches(queries, k, **kw)})"""


def _verdicts(queries: str) -> str:
    """One verdict row per query of the named CTE, queries without matches kept."""
    return f"""matched AS ({_matches(queries, 50)}),
stats AS (
  SELECT symbol, query_ts, count(*) AS n, count(*) FILTER (WHERE fwd_max_up > abs(fwd_max_down)) AS wins,
         avg(fwd_max_up) AS ap, avg(fwd_max_down) AS ad
  FROM matched GROUP BY 1, 2),
verdict AS (
  SELECT q.symbol, q.query_ts, q.regime, CAST(coalesce(s.n, 0) AS BIGINT) AS n_matches,
         s.ap AS avg_profit, s.ad AS avg_drawdown, s.wins / s.n AS win_rate,
         (s.wins / s.n) * s.ap + (1 - s.wins / s.n) * s.ad AS expectancy,
         CASE WHEN s.n IS NULL THEN NULL WHEN s.ad = 0 THEN 0e0 ELSE abs(s.ap / s.ad) END AS avg_rr
  FROM {queries} q LEFT JOIN stats s USING (symbol, query_ts)),
judged AS (
  SELECT *, coalesce(win_rate > 0.65 AND expectancy > 0.01, false) AS signal FROM verdict)"""


_NEWEST = """newest AS (
  SELECT symbol, regime, ts AS query_ts, bar_idx AS q_bar_idx, svec AS qvec, close, vec FROM scaled
  {where} QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1)"""
_VERDICT_COLS = "symbol, query_ts, regime, n_matches, win_rate, expectancy, avg_rr, signal"

GOLD_FEATURE_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}
SELECT symbol, ts, bar_idx, open, high, low, close, volume, ema_200, ema_trend, price_vs_ema,
       price_change_1, price_change_5, momentum_10, momentum_20, rsi_14, atr, volatility_change,
       range_position, volume_change, volume_trend, higher_highs, lower_lows, pv_divergence,
       fwd_max_up, fwd_max_down
FROM marked WHERE is_gold"""
DROP_INCOMPLETE_SQL = f"WITH RECURSIVE {FEATURE_TABLE} SELECT symbol, ts, bar_idx, is_gold AS complete FROM marked"
FEATURE_VECTOR_SQL = f"WITH RECURSIVE {FEATURE_TABLE} SELECT symbol, ts, bar_idx, vec FROM scaled WHERE is_gold"
REGIME_SPLIT_SQL = f"WITH RECURSIVE {FEATURE_TABLE} SELECT symbol, ts, bar_idx, regime FROM marked WHERE is_gold"
REGIME_COUNTS_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}
SELECT symbol, regime, count(*) AS n_vectors FROM marked WHERE is_gold GROUP BY 1, 2"""
SCALER_FIT_SQL = f"""WITH RECURSIVE {FEATURE_TABLE},
pos(pos, feature) AS (VALUES {", ".join(f"({i}, '{c}')" for i, c in enumerate(_F))})
SELECT s.symbol, CAST(p.pos AS INTEGER) AS pos, p.feature,
       CASE p.pos {" ".join(f"WHEN {i} THEN m{i}" for i in range(len(_F)))} END AS mean,
       CASE p.pos {" ".join(f"WHEN {i} THEN s{i}" for i in range(len(_F)))} END AS scale
FROM scaler s CROSS JOIN pos p"""
SCALER_TRANSFORM_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}
SELECT symbol, ts, bar_idx, svec AS vec FROM scaled WHERE is_gold"""
ANALOG_LIBRARY_SQL = f"WITH RECURSIVE {FEATURE_TABLE} SELECT symbol, regime, ts, bar_idx, vec FROM library"
LATEST_STATE_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}, {_NEWEST.format(where="")}
SELECT symbol, query_ts AS ts, q_bar_idx AS bar_idx, close, regime, vec FROM newest"""
SQUARED_L2_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}, {_NEWEST.format(where="")}
SELECT q.symbol, q.query_ts, l.ts, {_DIST} AS dist FROM newest q JOIN library l USING (symbol)"""
KNN_SEARCH_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}, {_NEWEST.format(where="")}
SELECT symbol, query_ts, rank, ts, bar_idx, similarity_score
FROM ({_ranked("newest", 50, same_regime=False, embargo=None)})"""
REGIME_KNN_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}
SELECT symbol, query_ts, regime, rank, ts, bar_idx, similarity_score FROM ({_ranked("registered", 50)})"""
TOP_K_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}
SELECT symbol, query_ts, rank, ts, similarity_score FROM ({_ranked("registered", 10, same_regime=False)})"""
OUTCOME_LOOKUP_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}
SELECT symbol, query_ts, rank, ts, similarity_score, close, fwd_max_up, fwd_max_down
FROM ({_ranked("registered", 50)})"""


def _registered_verdict(cols: str) -> str:
    return f"WITH RECURSIVE {FEATURE_TABLE}, {_verdicts('registered')} SELECT symbol, query_ts, {cols} FROM judged"


WIN_RATE_SQL = _registered_verdict("n_matches, win_rate")
AVG_EXCURSIONS_SQL = _registered_verdict("avg_profit, avg_drawdown")
EXPECTANCY_SQL = _registered_verdict("expectancy")
AVG_RR_SQL = _registered_verdict("avg_rr")
SIGNAL_GATE_SQL = _registered_verdict("signal")
SIGNAL_CYCLE_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}, {_NEWEST.format(where="")}, {_verdicts("newest")}
SELECT {_VERDICT_COLS} FROM judged"""
SIGNAL_CYCLE_AS_OF_SQL = f"""WITH RECURSIVE {FEATURE_TABLE},
{_NEWEST.format(where="WHERE ts + INTERVAL 4 HOUR <= TIMESTAMPTZ '2024-09-01 00:00:00+00'")},
{_verdicts("newest")}
SELECT {_VERDICT_COLS} FROM judged"""
_BACKTEST = """everything AS (
  SELECT symbol, regime, ts AS query_ts, bar_idx AS q_bar_idx, svec AS qvec, fwd_max_up, fwd_max_down
  FROM scaled WHERE is_gold)"""
HISTORICAL_BACKTEST_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}, {_BACKTEST}, {_verdicts("everything")}
SELECT {_VERDICT_COLS} FROM judged"""
SIGNAL_OUTCOME_SQL = f"""WITH RECURSIVE {FEATURE_TABLE}, {_BACKTEST}, {_verdicts("everything")}
SELECT j.symbol, j.regime, j.signal, count(*) AS n_bars,
       avg(CASE WHEN e.fwd_max_up > abs(e.fwd_max_down) THEN 1e0 ELSE 0e0 END) AS realized_win_rate,
       avg(e.fwd_max_up) AS avg_fwd_max_up, avg(e.fwd_max_down) AS avg_fwd_max_down
FROM judged j JOIN everything e USING (symbol, query_ts) GROUP BY 1, 2, 3"""

# Runs of one trend regime per symbol, over bars that have the 200-bar average.
REGIME_TRANSITION_SQL = f"""WITH RECURSIVE {FEATURE_TABLE},
trend AS (
  SELECT symbol, bar_idx, regime,
         CASE WHEN lag(regime) OVER (PARTITION BY symbol ORDER BY bar_idx) IS DISTINCT FROM regime
              THEN 1 ELSE 0 END AS opens
  FROM marked WHERE ema_200 IS NOT NULL),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY symbol ORDER BY bar_idx
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM trend),
runs AS (SELECT symbol, run_no, regime, count(*) AS n_bars FROM numbered GROUP BY symbol, run_no, regime),
last_run AS (SELECT symbol, max(run_no) AS last_no FROM runs GROUP BY symbol)
SELECT symbol, regime, CAST(count(*) AS BIGINT) AS n_runs, CAST(sum(n_bars) AS BIGINT) AS n_bars,
       avg(n_bars) AS avg_run_bars, CAST(max(n_bars) AS BIGINT) AS max_run_bars,
       CAST(sum(CASE WHEN run_no > 1 THEN 1 ELSE 0 END) AS BIGINT) AS flips_in,
       bool_or(run_no = last_no) AS current
FROM runs JOIN last_run USING (symbol) GROUP BY symbol, regime"""

# Age of the bar answering each request: newest bar with all search features
# closed by as_of (any such bar when as_of is null), measured to as_of or requested_at.
REQUEST_LATENCY_SQL = f"""WITH RECURSIVE {FEATURE_TABLE},
known AS (SELECT DISTINCT symbol FROM ohlcv_candles),
req AS (
  SELECT request_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS sym, as_of, requested_at
  FROM analog_requests),
placed AS (
  SELECT r.request_id, max(m.ts) AS query_ts
  FROM req r LEFT JOIN marked m
    ON m.symbol = r.sym AND m.has_features AND (r.as_of IS NULL OR m.ts + INTERVAL 4 HOUR <= r.as_of)
  GROUP BY r.request_id),
timed AS (
  SELECT r.request_id, k.symbol, r.requested_at, r.as_of, p.query_ts,
         p.query_ts + INTERVAL 4 HOUR AS bar_close,
         CAST(floor(epoch(coalesce(r.as_of, r.requested_at))) - floor(epoch(p.query_ts + INTERVAL 4 HOUR))
              AS BIGINT) AS lag_seconds
  FROM req r JOIN placed p USING (request_id) LEFT JOIN known k ON k.symbol = r.sym)
SELECT *, CAST(floor(lag_seconds / 14400e0) AS BIGINT) AS bars_behind,
       floor(lag_seconds / 14400e0) >= 1 AS stale, bar_close > requested_at AS after_request
FROM timed"""

BY_QUERY = {
    "ohlcv_resample": OHLCV_RESAMPLE_SQL,
    "multi_timeframe_resample": MULTI_TIMEFRAME_SQL,
    "price_change_1": PRICE_CHANGE_1_SQL,
    "price_change_5": PRICE_CHANGE_5_SQL,
    "momentum_10": MOMENTUM_10_SQL,
    "momentum_20": MOMENTUM_20_SQL,
    "range_position": RANGE_POSITION_SQL,
    "volume_change": VOLUME_CHANGE_SQL,
    "volume_sma_10": VOLUME_SMA_10_SQL,
    "volume_trend": VOLUME_TREND_SQL,
    "higher_highs": HIGHER_HIGHS_SQL,
    "lower_lows": LOWER_LOWS_SQL,
    "pv_divergence": PV_DIVERGENCE_SQL,
    "fwd_max_up": FWD_MAX_UP_SQL,
    "fwd_max_down": FWD_MAX_DOWN_SQL,
    "ema_200": EMA_200_SQL,
    "ema_trend": EMA_TREND_SQL,
    "price_vs_ema": PRICE_VS_EMA_SQL,
    "rsi_14": RSI_14_SQL,
    "atr_14": ATR_14_SQL,
    "volatility_change": VOLATILITY_CHANGE_SQL,
    "request_symbol_resolution": REQUEST_RESOLUTION_SQL,
    "gold_feature_build": GOLD_FEATURE_SQL,
    "drop_incomplete_rows": DROP_INCOMPLETE_SQL,
    "feature_vector": FEATURE_VECTOR_SQL,
    "regime_split": REGIME_SPLIT_SQL,
    "regime_counts": REGIME_COUNTS_SQL,
    "scaler_fit": SCALER_FIT_SQL,
    "scaler_transform": SCALER_TRANSFORM_SQL,
    "analog_library_build": ANALOG_LIBRARY_SQL,
    "latest_state": LATEST_STATE_SQL,
    "squared_l2_distance": SQUARED_L2_SQL,
    "knn_search": KNN_SEARCH_SQL,
    "regime_knn_join": REGIME_KNN_SQL,
    "top_k_matches": TOP_K_SQL,
    "outcome_lookup": OUTCOME_LOOKUP_SQL,
    "win_rate": WIN_RATE_SQL,
    "avg_excursions": AVG_EXCURSIONS_SQL,
    "expectancy": EXPECTANCY_SQL,
    "avg_rr": AVG_RR_SQL,
    "signal_gate": SIGNAL_GATE_SQL,
    "signal_cycle": SIGNAL_CYCLE_SQL,
    "signal_cycle_as_of": SIGNAL_CYCLE_AS_OF_SQL,
    "historical_signal_backtest": HISTORICAL_BACKTEST_SQL,
    "signal_outcome_evaluation": SIGNAL_OUTCOME_SQL,
    "regime_transition_report": REGIME_TRANSITION_SQL,
    "request_latency_report": REQUEST_LATENCY_SQL,
}
