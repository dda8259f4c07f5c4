"""DuckDB statements that state what the trend jobs return.

They run over the input tables registered as views under their own names and
serve as an independent check of the Spark jobs.  Times come back as
zone-less timestamps holding UTC, or as text.
"""

# Tick validation over the message table: first failing check wins.
CHECKED_TICKS = r"""
WITH msgs AS (
  SELECT DISTINCT ON ("partition", "offset") * FROM feed_messages
),
decoded AS (
  SELECT * EXCLUDE (value), CASE WHEN json_valid(value) THEN value END AS value FROM msgs
),
objects AS (
  SELECT *, coalesce(json_type(value) = 'OBJECT', false) AS ok FROM decoded
),
fields AS (
  SELECT "partition", "offset", "timestamp", ok,
    CASE WHEN ok THEN json_extract_string(value, '$."ID"') END AS symbol,
    CASE WHEN ok THEN json_extract_string(value, '$."SecType"') END AS sec_type,
    CASE WHEN ok THEN json_extract_string(value, '$."Last"') END AS last,
    CASE WHEN ok THEN coalesce(nullif(json_extract_string(value, '$."Trading date"'), ''),
                               json_extract_string(value, '$."Date"'), '')
                      || ' ' || coalesce(json_extract_string(value, '$."Trading time"'), '') END AS ts_text
  FROM objects
),
parts AS (
  SELECT *,
    regexp_matches(ts_text, '^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\.[0-9]{1,6}$') AS tm,
    CASE WHEN regexp_matches(trim(last), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN TRY_CAST(trim(last) AS DOUBLE) END AS p0
  FROM fields
),
timed AS (
  SELECT *,
    CASE WHEN tm THEN TRY_CAST(printf('%04d-%02d-%02d',
        TRY_CAST(regexp_extract(ts_text, '^[0-9]+-[0-9]+-([0-9]+)', 1) AS INT),
        TRY_CAST(regexp_extract(ts_text, '^[0-9]+-([0-9]+)', 1) AS INT),
        TRY_CAST(regexp_extract(ts_text, '^([0-9]+)', 1) AS INT)) AS DATE) END AS d,
    TRY_CAST(regexp_extract(ts_text, ' ([0-9]+):', 1) AS BIGINT) AS hh,
    TRY_CAST(regexp_extract(ts_text, ':([0-9]+):', 1) AS BIGINT) AS mi,
    TRY_CAST(regexp_extract(ts_text, ':([0-9]+)\.', 1) AS BIGINT) AS ss,
    TRY_CAST(rpad(substr(regexp_extract(ts_text, '\.([0-9]+)$', 1), 1, 3), 3, '0') AS BIGINT) AS ms
  FROM parts
),
checked AS (
  SELECT "partition", "offset", "timestamp", symbol, sec_type, last, ts_text,
    CASE WHEN isfinite(p0) THEN p0 END AS price,
    CASE WHEN d IS NOT NULL AND hh < 24 AND mi < 60 AND ss < 60
         THEN make_timestamp(epoch_us(CAST(d AS TIMESTAMP)) + ((hh * 3600 + mi * 60 + ss) * 1000 + ms) * 1000) END
      AS event_time,
    ok
  FROM timed
),
v AS (
  SELECT *,
    CASE WHEN NOT ok THEN 'bad_json'
         WHEN coalesce(symbol, '') = '' OR coalesce(sec_type, '') = '' OR coalesce(last, '') = '' THEN 'missing_field'
         WHEN price IS NULL THEN 'bad_price'
         WHEN event_time IS NULL THEN 'bad_time' END AS reject_reason
  FROM checked
)
"""

TICK_VALIDATE = r"""
SELECT "partition", "offset", symbol, sec_type, ts_text,
  event_time, price, reject_reason
FROM v
"""

TICK_VALIDATE_SQL = CHECKED_TICKS + TICK_VALIDATE

_VALID_TICKS = r"""
, ticks AS (
  SELECT * FROM v WHERE reject_reason IS NULL
),
ranked AS (
  SELECT *, make_timestamp((epoch_us(event_time) // 300000000) * 300000000) AS ws,
    row_number() OVER (PARTITION BY symbol, epoch_us(event_time) // 300000000
                       ORDER BY "timestamp", "partition", "offset") AS first_rank,
    row_number() OVER (PARTITION BY symbol, epoch_us(event_time) // 300000000
                       ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS last_rank
  FROM ticks
),
bars AS (
  SELECT symbol, ws, ws + INTERVAL 5 MINUTE AS we,
    max(CASE WHEN first_rank = 1 THEN price END) AS open,
    max(CASE WHEN last_rank = 1 THEN price END) AS close,
    count(*) AS ticks
  FROM ranked GROUP BY symbol, ws
)
"""

BARS_5M_SQL = CHECKED_TICKS + _VALID_TICKS + r"""
SELECT symbol, ws AS window_start, we AS window_end, open, close, ticks FROM bars
"""

_EMA = r"""
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ws) AS rn FROM bars
),
ema AS (
  WITH RECURSIVE e(symbol, rn, ws, we, close, f, s, pf, ps) AS (
    SELECT symbol, rn, ws, we, close, close, close, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
    FROM numbered WHERE rn = 1
    UNION ALL
    SELECT b.symbol, b.rn, b.ws, b.we, b.close,
      (CAST(2 AS DOUBLE) / CAST(39 AS DOUBLE)) * b.close + (1 - CAST(2 AS DOUBLE) / CAST(39 AS DOUBLE)) * e.f,
      (CAST(2 AS DOUBLE) / CAST(101 AS DOUBLE)) * b.close + (1 - CAST(2 AS DOUBLE) / CAST(101 AS DOUBLE)) * e.s,
      e.f, e.s
    FROM e JOIN numbered b ON b.symbol = e.symbol AND b.rn = e.rn + 1
  )
  SELECT *,
    CASE WHEN pf IS NULL THEN NULL
         WHEN f > s AND pf <= ps THEN 'Buy'
         WHEN s > f AND ps <= pf THEN 'Sell' END AS advice
  FROM e
)
"""

CROSSOVER_ADVICE_SQL = CHECKED_TICKS + _VALID_TICKS + _EMA + r"""
SELECT symbol, ws AS window_start, we AS window_end, close,
  f AS ema_38, s AS ema_100, advice, CASE WHEN advice IS NOT NULL THEN epoch_ms(we) END AS advice_timestamp
FROM ema
"""

TREND_ADVICE_SQL = CHECKED_TICKS + _VALID_TICKS + _EMA + r"""
SELECT symbol, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start, strftime(we, '%Y-%m-%d %H:%M:%S') AS window_end,
  f AS ema_38, s AS ema_100, advice, epoch_ms(we) AS advice_timestamp
FROM ema WHERE advice IS NOT NULL
"""

TICK_QUARANTINE_REPORT_SQL = "SELECT reject_reason, count(*) AS messages, count(DISTINCT symbol) AS symbols FROM (" + (
    TICK_VALIDATE_SQL
) + ") t WHERE reject_reason IS NOT NULL GROUP BY reject_reason"

# Priced ticks (valid, or valid but for an unreadable time).
PRICE_SERIES_DEDUP_SQL = CHECKED_TICKS + r"""
SELECT DISTINCT symbol, ts_text, price FROM v WHERE reject_reason IS NULL OR reject_reason = 'bad_time'
"""

TICKER_FILTER_SQL = CHECKED_TICKS + r"""
SELECT "partition", "offset", symbol, ts_text, price FROM v
WHERE (reject_reason IS NULL OR reject_reason = 'bad_time') AND symbol IN (SELECT symbol FROM watchlist)
"""

# The 10-second watermark at each tick's arrival, over all symbols.
_STAMPED = r"""
, stamped AS (
  SELECT *,
    max(event_time) OVER (ORDER BY "timestamp", "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 SECOND AS watermark,
    make_timestamp((epoch_us(event_time) // 300000000 + 1) * 300000000) AS wend
  FROM v WHERE reject_reason IS NULL
)
"""

TICK_WATERMARK_SQL = CHECKED_TICKS + _STAMPED + r"""
SELECT "partition", "offset", symbol, event_time, watermark,
  coalesce(event_time < watermark, false) AS behind, coalesce(wend <= watermark, false) AS late
FROM stamped
"""

LATE_TICK_DROP_SQL = CHECKED_TICKS + _STAMPED + r"""
SELECT "partition", "offset", symbol, event_time, wend AS window_end, watermark FROM stamped WHERE wend <= watermark
"""

TREND_ADVICE_LATE_DROP_SQL = (
    CHECKED_TICKS
    + _STAMPED
    + _VALID_TICKS.replace(
        "SELECT * FROM v WHERE reject_reason IS NULL", "SELECT * FROM stamped WHERE NOT coalesce(wend <= watermark, false)"
    )
    + _EMA
    + r"""
SELECT symbol, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start, strftime(we, '%Y-%m-%d %H:%M:%S') AS window_end,
  f AS ema_38, s AS ema_100, advice, epoch_ms(we) AS advice_timestamp
FROM ema WHERE advice IS NOT NULL
"""
)

RESULT_FORMAT_SQL = CHECKED_TICKS + _VALID_TICKS + _EMA + r"""
SELECT symbol, strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start, strftime(we, '%Y-%m-%d %H:%M:%S') AS window_end,
  coalesce(f, 0.0) AS ema_38, coalesce(s, 0.0) AS ema_100, coalesce(advice, '') AS advice,
  CASE WHEN advice IS NOT NULL THEN epoch_ms(we) ELSE -1 END AS advice_timestamp
FROM ema
"""

TEXT_LINE_SCAN_SQL = r"""
SELECT file_path, line_no, line, row_number() OVER (ORDER BY file_path, line_no) AS seq
FROM (SELECT DISTINCT ON (file_path, line_no) file_path, line_no, line FROM tick_lines)
"""
