"""Reference SQL (DuckDB dialect) for the panel-level jobs, over the input tables registered as
views under their own names. Tests compare each job with its statement."""

from __future__ import annotations

# English month abbreviations accepted in quote dates.
_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def _r(x: str, y: str) -> str:
    """Pearson correlation over rows where x and y are both present; null below two pairs or
    with a constant side."""
    return (
        f"CASE WHEN count({x} + {y}) >= 2 AND var_pop({x}) FILTER (WHERE {y} IS NOT NULL) > 0 "
        f"AND var_pop({y}) FILTER (WHERE {x} IS NOT NULL) > 0 "
        f"THEN greatest(-1.0, least(1.0, corr({y}, {x}))) END"
    )


def _n(x: str, y: str) -> str:
    return f"count({x} + {y})"


SCORES_CTE = """
score_raw AS (
  SELECT batch, origin, name, weight, regexp_replace(name, '[^0-9]', '', 'g') AS digits FROM file_scores
), score_dated AS (
  SELECT batch, origin, name, weight,
         CASE WHEN length(digits) = 8 THEN CAST(try_strptime(digits, '%Y%m%d') AS DATE) END AS date
  FROM score_raw
), scores AS (
  SELECT batch, origin, date, weight FROM score_dated
  WHERE date IS NOT NULL AND origin IS NOT NULL AND weight IS NOT NULL AND NOT isnan(weight)
), score_bounds AS (
  SELECT min(weight) AS lo, max(weight) AS hi FROM scores
), norm AS (
  SELECT batch, origin, date, CASE WHEN hi > lo THEN (weight - lo) / (hi - lo) END AS weight
  FROM scores, score_bounds
)"""

MARKET_CTE = f"""
quotes AS (
  SELECT DISTINCT symbol, date AS raw_date, change_pct FROM market_quotes
), quote_parts AS (
  SELECT symbol, raw_date,
         replace(regexp_replace(change_pct, '^\\s+|\\s+$', '', 'g'), '%', '') AS c
  FROM quotes
), market AS (
  SELECT symbol,
         CASE WHEN regexp_full_match(raw_date, '({_MONTHS}) [0-9]{{1,2}}, [0-9]{{4}}')
              THEN CAST(try_strptime(raw_date, '%b %d, %Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(c AS DOUBLE) END AS change
  FROM quote_parts
), returns AS (
  SELECT symbol, date, change FROM market WHERE date IS NOT NULL
)"""

PANEL_CTE = f"""WITH {SCORES_CTE.strip()},
{MARKET_CTE.strip()},
panel AS (
  SELECT coalesce(n.date, m.date) AS date, n.origin, n.weight, m.change
  FROM norm n FULL JOIN (SELECT date, change FROM returns WHERE symbol = 'MRC40') m ON n.date = m.date
)"""

DATE_SCORES_SQL = f"WITH {SCORES_CTE.strip()} SELECT batch, origin, name, date, weight FROM score_dated"
READ_SCORE_FILES_SQL = f"WITH {SCORES_CTE.strip()} SELECT batch, origin, date, weight FROM scores"
UNION_SCORE_BATCHES_SQL = READ_SCORE_FILES_SQL
NORMALISE_SCORES_SQL = f"WITH {SCORES_CTE.strip()} SELECT batch, origin, date, weight FROM norm"
MARKET_RETURNS_SQL = f"WITH {MARKET_CTE.strip()} SELECT symbol, date, change FROM returns"

NEWS_MARKET_PANEL_SQL = PANEL_CTE + " SELECT date, origin, weight, change FROM panel"
EXPORT_PANEL_CSV_SQL = NEWS_MARKET_PANEL_SQL

ALIGN_PANEL_SQL = f"""WITH {SCORES_CTE.strip()},
{MARKET_CTE.strip()},
symbols AS (SELECT DISTINCT symbol FROM returns),
per_symbol AS (SELECT s.symbol, n.date, n.origin, n.weight FROM norm n, symbols s)
SELECT coalesce(p.symbol, m.symbol) AS symbol, coalesce(p.date, m.date) AS date, p.origin, p.weight, m.change
FROM per_symbol p FULL JOIN returns m ON p.symbol = m.symbol AND p.date = m.date"""

ORIGIN_SLICE_SQL = PANEL_CTE + """
SELECT date, origin, weight, change FROM panel
WHERE origin = (SELECT min(origin) FROM panel) OR origin IS NULL"""

COMPLETE_ROWS_SQL = PANEL_CTE + """
SELECT date, origin, weight, change FROM panel
WHERE date IS NOT NULL AND origin IS NOT NULL AND weight IS NOT NULL AND change IS NOT NULL
  AND NOT isnan(weight) AND NOT isnan(change)"""

_CALENDAR = """, days AS (
  SELECT CAST(d AS DATE) AS date FROM (SELECT min(date) AS lo, max(date) AS hi FROM panel),
  LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)
), calendar AS (
  SELECT date, origin, weight, change FROM panel
  UNION ALL
  SELECT date, NULL, NULL, NULL FROM days WHERE date NOT IN (SELECT date FROM panel)
)"""

COMPLETE_CALENDAR_SQL = PANEL_CTE + _CALENDAR + " SELECT date, origin, weight, change FROM calendar"
NEUTRAL_FILL_SQL = PANEL_CTE + _CALENDAR + """
SELECT date, origin, coalesce(weight, 0.5) AS weight, coalesce(change, 0.0) AS change FROM calendar"""

_WEEK_START = "CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE)"
_YEARLESS_WEEK = "CAST((dayofyear(CAST(date + (6 - CAST(dayofweek(date) AS INTEGER)) AS DATE)) - 1) // 7 + 1 AS INTEGER)"

CALENDAR_KEYS_SQL = PANEL_CTE + f"""
SELECT date, origin, weight, change, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
       {_WEEK_START} AS week_start, {_YEARLESS_WEEK} AS week_of_year
FROM panel"""

WEEKLY_MEANS_SQL = PANEL_CTE + f"""
SELECT {_WEEK_START} AS week_start, avg(weight) AS weight, avg(change) AS change FROM panel GROUP BY 1"""

SAME_DAY_CORRELATION_SQL = PANEL_CTE + f" SELECT {_r('weight', 'change')} AS r, {_n('weight', 'change')} AS n FROM panel"

WEEKLY_CORRELATION_SQL = PANEL_CTE + f""",
weeks AS (SELECT {_WEEK_START} AS week_start, avg(weight) AS weight, avg(change) AS change FROM panel GROUP BY 1)
SELECT {_r('weight', 'change')} AS r, {_n('weight', 'change')} AS n FROM weeks"""

_LAG_PAIRS = """,
lags AS (SELECT * FROM (VALUES (1), (-1), (2)) t(lag)),
pairs AS (
  SELECT l.lag, x.date, x.weight, y.change
  FROM (SELECT date, weight FROM panel WHERE weight IS NOT NULL) x, lags l,
       (SELECT date, change FROM panel WHERE change IS NOT NULL) y
  WHERE y.date = CAST(x.date + l.lag AS DATE)
)"""

DAY_LAG_PAIRS_SQL = PANEL_CTE + _LAG_PAIRS + " SELECT lag, date, weight, change FROM pairs"
DAY_LAG_CORRELATION_SQL = PANEL_CTE + _LAG_PAIRS + f"""
SELECT l.lag, {_r('p.weight', 'p.change')} AS r, {_n('p.weight', 'p.change')} AS n
FROM lags l LEFT JOIN pairs p ON p.lag = l.lag GROUP BY l.lag"""

_WEEK_PAIRS = f""",
weeks AS (SELECT {_WEEK_START} AS week_start, avg(weight) AS weight, avg(change) AS change FROM panel GROUP BY 1),
wpairs AS (
  SELECT 'market_leads' AS direction, a.week_start, b.weight, a.change
  FROM weeks a JOIN weeks b ON b.week_start = CAST(a.week_start + 7 AS DATE)
  UNION ALL
  SELECT 'news_leads', a.week_start, a.weight, b.change
  FROM weeks a JOIN weeks b ON b.week_start = CAST(a.week_start + 7 AS DATE)
)"""

WEEK_LAG_PAIRS_SQL = PANEL_CTE + _WEEK_PAIRS + """
SELECT direction, week_start, strftime(week_start, '%Y-%m-%d') || '/' || strftime(CAST(week_start + 7 AS DATE), '%Y-%m-%d') AS label,
       weight, change FROM wpairs"""

WEEK_LAG_CORRELATION_SQL = PANEL_CTE + _WEEK_PAIRS + f"""
SELECT l.lag, {_r('p.weight', 'p.change')} AS r, {_n('p.weight', 'p.change')} AS n
FROM (VALUES (-1, 'market_leads'), (1, 'news_leads')) l(lag, direction)
LEFT JOIN wpairs p ON p.direction = l.direction GROUP BY l.lag"""

LINEAR_FIT_SQL = PANEL_CTE + """,
pts AS (SELECT weight AS x, change AS y FROM panel WHERE weight IS NOT NULL AND change IS NOT NULL),
fit AS (SELECT count(*) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
               covar_pop(x, y) AS cxy, corr(y, x) AS r FROM pts)
SELECT CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2,
       n
FROM fit"""


def _report_sql(day_key: str, week_key: str, week_step: int) -> str:
    scoped = """,
origins AS (SELECT DISTINCT origin FROM panel WHERE origin IS NOT NULL),
scoped AS (
  SELECT 'all' AS scope, date, origin, weight, change FROM panel
  UNION ALL SELECT origin, date, origin, weight, change FROM panel WHERE origin IS NOT NULL
  UNION ALL SELECT o.origin, p.date, p.origin, p.weight, p.change FROM panel p, origins o WHERE p.origin IS NULL
),
scopes AS (SELECT DISTINCT scope FROM scoped)"""
    body = f""",
keyed AS (SELECT scope, weight, change, {day_key} AS k, {week_key} AS wk FROM scoped),
weeks AS (SELECT scope, wk, avg(weight) AS weight, avg(change) AS change FROM keyed GROUP BY scope, wk),
same AS (
  SELECT s.scope, 'same_day' AS metric, 0 AS lag, {_r('k.weight', 'k.change')} AS r, {_n('k.weight', 'k.change')} AS n
  FROM scopes s LEFT JOIN keyed k ON k.scope = s.scope GROUP BY s.scope
),
complete AS (
  SELECT 'all' AS scope, 'same_day_complete' AS metric, 0 AS lag, {_r('weight', 'change')} AS r, {_n('weight', 'change')} AS n
  FROM keyed WHERE scope = 'all' AND weight IS NOT NULL AND change IS NOT NULL
),
weekly AS (
  SELECT s.scope, 'weekly' AS metric, 0 AS lag, {_r('w.weight', 'w.change')} AS r, {_n('w.weight', 'w.change')} AS n
  FROM scopes s LEFT JOIN weeks w ON w.scope = s.scope GROUP BY s.scope
),
lags AS (SELECT * FROM (VALUES (1), (-1), (2)) t(lag)),
dpairs AS (
  SELECT x.scope, l.lag, x.weight, y.change
  FROM (SELECT scope, k, weight FROM keyed WHERE weight IS NOT NULL) x, lags l,
       (SELECT scope, k, change FROM keyed WHERE change IS NOT NULL) y
  WHERE y.scope = x.scope AND y.k = x.k + l.lag
),
dlag AS (
  SELECT s.scope, 'day_lag' AS metric, l.lag, {_r('p.weight', 'p.change')} AS r, {_n('p.weight', 'p.change')} AS n
  FROM scopes s CROSS JOIN lags l LEFT JOIN dpairs p ON p.scope = s.scope AND p.lag = l.lag
  GROUP BY s.scope, l.lag
),
wpairs AS (
  SELECT a.scope, -1 AS lag, b.weight, a.change FROM weeks a JOIN weeks b ON b.scope = a.scope AND b.wk = a.wk + {week_step}
  UNION ALL
  SELECT a.scope, 1 AS lag, a.weight, b.change FROM weeks a JOIN weeks b ON b.scope = a.scope AND b.wk = a.wk + {week_step}
),
wlag AS (
  SELECT s.scope, 'week_lag' AS metric, l.lag, {_r('p.weight', 'p.change')} AS r, {_n('p.weight', 'p.change')} AS n
  FROM scopes s CROSS JOIN (VALUES (-1), (1)) l(lag) LEFT JOIN wpairs p ON p.scope = s.scope AND p.lag = l.lag
  GROUP BY s.scope, l.lag
)
SELECT scope, metric, CAST(lag AS INTEGER) AS lag, r, n FROM same
UNION ALL SELECT scope, metric, CAST(lag AS INTEGER), r, n FROM complete
UNION ALL SELECT scope, metric, CAST(lag AS INTEGER), r, n FROM weekly
UNION ALL SELECT scope, metric, CAST(lag AS INTEGER), r, n FROM dlag
UNION ALL SELECT scope, metric, CAST(lag AS INTEGER), r, n FROM wlag"""
    return PANEL_CTE + scoped + body


CORRELATION_REPORT_SQL = _report_sql("CAST(date - DATE '1970-01-01' AS INTEGER)",
                                     f"CAST({_WEEK_START} - DATE '1970-01-01' AS INTEGER)", 7)
YEARLESS_CORRELATION_REPORT_SQL = _report_sql("CAST(dayofyear(date) AS INTEGER)", _YEARLESS_WEEK, 1)

OUTLET_LEAD_LAG_SCAN_SQL = PANEL_CTE + """,
origins AS (SELECT DISTINCT origin FROM panel WHERE origin IS NOT NULL),
scoped AS (
  SELECT origin AS scope, date, weight, change FROM panel WHERE origin IS NOT NULL
  UNION ALL SELECT o.origin, p.date, p.weight, p.change FROM panel p, origins o WHERE p.origin IS NULL
),
lags AS (SELECT CAST(l AS INTEGER) AS lag FROM range(-7, 8) t(l)),
pairs AS (
  SELECT x.scope, l.lag, x.weight, y.change
  FROM (SELECT scope, date, weight FROM scoped WHERE weight IS NOT NULL) x, lags l,
       (SELECT scope, date, change FROM scoped WHERE change IS NOT NULL) y
  WHERE y.scope = x.scope AND y.date = CAST(x.date + l.lag AS DATE)
)
SELECT o.origin, l.lag, """ + _r("p.weight", "p.change") + " AS r, " + _n("p.weight", "p.change") + """ AS n
FROM origins o CROSS JOIN lags l LEFT JOIN pairs p ON p.scope = o.origin AND p.lag = l.lag
GROUP BY o.origin, l.lag"""

INSTRUMENT_ORIGIN_CORRELATIONS_SQL = f"""WITH {SCORES_CTE.strip()},
{MARKET_CTE.strip()},
symbols AS (SELECT DISTINCT symbol FROM returns),
origins AS (SELECT DISTINCT origin FROM norm),
per_symbol AS (SELECT s.symbol, n.date, n.origin, n.weight FROM norm n, symbols s),
panels AS (
  SELECT coalesce(p.symbol, m.symbol) AS symbol, coalesce(p.date, m.date) AS date, p.origin, p.weight, m.change
  FROM per_symbol p FULL JOIN returns m ON p.symbol = m.symbol AND p.date = m.date
),
scoped AS (
  SELECT symbol, origin AS scope, date, weight, change FROM panels WHERE origin IS NOT NULL
  UNION ALL SELECT p.symbol, o.origin, p.date, p.weight, p.change FROM panels p, origins o WHERE p.origin IS NULL
),
lags AS (SELECT * FROM (VALUES (0), (1)) t(lag)),
pairs AS (
  SELECT x.symbol, x.scope, l.lag, x.weight, y.change
  FROM (SELECT symbol, scope, date, weight FROM scoped WHERE weight IS NOT NULL) x, lags l,
       (SELECT symbol, scope, date, change FROM scoped WHERE change IS NOT NULL) y
  WHERE y.symbol = x.symbol AND y.scope = x.scope AND y.date = CAST(x.date + l.lag AS DATE)
)
SELECT s.symbol, o.origin, l.lag, {_r('p.weight', 'p.change')} AS r, {_n('p.weight', 'p.change')} AS n
FROM symbols s CROSS JOIN origins o CROSS JOIN lags l
LEFT JOIN pairs p ON p.symbol = s.symbol AND p.scope = o.origin AND p.lag = l.lag
GROUP BY s.symbol, o.origin, l.lag"""

_FILLED = """,
origins AS (SELECT DISTINCT origin FROM panel WHERE origin IS NOT NULL),
series AS (
  SELECT origin, date, weight, change FROM panel WHERE origin IS NOT NULL
  UNION ALL SELECT o.origin, p.date, p.weight, p.change FROM panel p, origins o WHERE p.origin IS NULL
),
bounds AS (SELECT origin, min(date) AS lo, max(date) AS hi FROM series GROUP BY origin),
cal AS (
  SELECT origin, CAST(d AS DATE) AS date FROM bounds, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS t(d)
),
filled AS (
  SELECT origin, date, coalesce(weight, 0.5) AS weight, coalesce(change, 0.0) AS change FROM series
  UNION ALL
  SELECT c.origin, c.date, 0.5, 0.0 FROM cal c
  WHERE NOT EXISTS (SELECT 1 FROM series s WHERE s.origin = c.origin AND s.date = c.date)
),
complete AS (
  SELECT origin, date, weight, change FROM series WHERE weight IS NOT NULL AND change IS NOT NULL
)"""

FILLED_DAILY_PANEL_SQL = PANEL_CTE + _FILLED + " SELECT origin, date, weight, change FROM filled"


def _round2(x: str) -> str:
    """Round to two places, halves away from zero, on the shortest decimal form of a double."""
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 17)), 2) AS DOUBLE)"


def _daily(table: str) -> str:
    mean = "CAST(sum(CAST(CAST(change AS VARCHAR) AS DECIMAL(30, 12))) AS DOUBLE) / count(change)"
    return f"""(SELECT date, avg(weight) AS indicator, {_round2(mean)} AS change FROM {table} GROUP BY date)"""


_DAILY = _FILLED + f""",
daily AS {_daily('filled')}"""

DAILY_INDICATOR_SQL = PANEL_CTE + _DAILY + " SELECT date, indicator, change FROM daily"

_SIGNAL = "CASE WHEN indicator >= 0.5 THEN 'BUY' ELSE 'SELL' END"
_KEEP = "indicator IS NOT NULL AND NOT isnan(indicator) AND change IS NOT NULL"

TRADE_SIGNAL_SQL = PANEL_CTE + _DAILY + f"""
SELECT date, indicator, change, {_SIGNAL} AS signal FROM daily WHERE {_KEEP}"""

LABEL_HITS_SQL = PANEL_CTE + _DAILY + f"""
SELECT date, {_SIGNAL} AS signal, change, ((change >= 0) = ({_SIGNAL} = 'SELL')) AS correct
FROM daily WHERE {_KEEP}"""

NEXT_DAY_RETURN_SQL = PANEL_CTE + _DAILY + """
SELECT a.date, a.indicator, b.change FROM daily a JOIN daily b ON b.date = CAST(a.date + 1 AS DATE)"""

_TWO_DAY = _round2("((1 + a.change / 100) * (1 + b.change / 100) - 1) * 100")

TWO_DAY_RETURN_SQL = PANEL_CTE + _DAILY + f"""
SELECT a.date, a.indicator, {_TWO_DAY} AS change FROM daily a JOIN daily b ON b.date = CAST(a.date + 1 AS DATE)"""


def _horizons(daily: str, panel_name: str | None) -> str:
    tag = f"'{panel_name}' AS panel, " if panel_name else ""
    parts = []
    for name, rows in (
        ("same_day", f"SELECT indicator, change FROM {daily}"),
        ("next_day", f"SELECT a.indicator, b.change FROM {daily} a JOIN {daily} b ON b.date = CAST(a.date + 1 AS DATE)"),
        ("two_day", f"SELECT a.indicator, {_TWO_DAY} AS change FROM {daily} a JOIN {daily} b ON b.date = CAST(a.date + 1 AS DATE)"),
    ):
        parts.append(f"""SELECT {tag}'{name}' AS horizon,
       CAST(count(*) FILTER (WHERE (change >= 0) = ({_SIGNAL} = 'SELL')) AS BIGINT) AS correct,
       CAST(count(*) AS BIGINT) AS total,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE (change >= 0) = ({_SIGNAL} = 'SELL')) / count(*) END AS accuracy
FROM ({rows}) WHERE {_KEEP}""")
    return "\nUNION ALL\n".join(parts)


HIT_RATE_SQL = PANEL_CTE + _DAILY + "\n" + _horizons("daily", None)

SIGNAL_HIT_RATES_SQL = PANEL_CTE + _DAILY + f""",
cdaily AS {_daily('complete')}
""" + _horizons("daily", "filled") + "\nUNION ALL\n" + _horizons("cdaily", "complete")

_CHARTS = f""",
origins AS (SELECT DISTINCT origin FROM panel WHERE origin IS NOT NULL),
scoped AS (
  SELECT 'all' AS scope, date, weight, change FROM panel
  UNION ALL SELECT origin, date, weight, change FROM panel WHERE origin IS NOT NULL
  UNION ALL SELECT o.origin, p.date, p.weight, p.change FROM panel p, origins o WHERE p.origin IS NULL
),
weeks AS (SELECT scope, {_WEEK_START} AS week_start, avg(weight) AS weight, avg(change) AS change FROM scoped GROUP BY 1, 2),
charts AS (
  SELECT scope || '_weekly' AS chart, week_start, weight, change FROM weeks
  UNION ALL
  SELECT a.scope || '_market_leads', a.week_start, b.weight, a.change
  FROM weeks a JOIN weeks b ON b.scope = a.scope AND b.week_start = CAST(a.week_start + 7 AS DATE)
  UNION ALL
  SELECT a.scope || '_news_leads', a.week_start, a.weight, b.change
  FROM weeks a JOIN weeks b ON b.scope = a.scope AND b.week_start = CAST(a.week_start + 7 AS DATE)
)"""

WEEKLY_CHART_TABLES_SQL = PANEL_CTE + _CHARTS + " SELECT chart, week_start, weight, change FROM charts"

CHART_LINE_FITS_SQL = PANEL_CTE + _CHARTS + """,
pts AS (
  SELECT chart, CASE WHEN change IS NOT NULL THEN weight END AS x, CASE WHEN weight IS NOT NULL THEN change END AS y
  FROM charts
),
fit AS (SELECT chart, count(x) AS n, avg(x) AS mx, avg(y) AS my, var_pop(x) AS vx, var_pop(y) AS vy,
               covar_pop(x, y) AS cxy, corr(y, x) AS r FROM pts GROUP BY chart)
SELECT chart,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN r * r END AS r2,
       n
FROM fit"""
