"""Reference SQL (DuckDB dialect) for the research jobs, over the input tables registered as views under their own names."""

from __future__ import annotations

from marketmood.plans.study_sql import MARKET_CTE, SCORES_CTE
from marketmood.plans.text_sql import CORPUS_CTE

WALK_FORWARD_BACKTEST_SQL = f"""WITH {SCORES_CTE.strip()},
{MARKET_CTE.strip()},
news AS (SELECT date, avg(weight) AS mean, min(weight) AS lo, max(weight) AS hi FROM scores GROUP BY date),
bounds AS (
  SELECT date, mean, min(lo) OVER (ORDER BY date) AS lo, max(hi) OVER (ORDER BY date) AS hi FROM news
), signals AS (
  SELECT date AS news_date, round((mean - lo) / (hi - lo), 9) AS indicator FROM bounds WHERE hi > lo
), days AS (
  SELECT date, avg(change) AS change FROM returns WHERE symbol = 'MRC40' AND change IS NOT NULL GROUP BY date
), followed AS (
  SELECT d.date, s.news_date, s.indicator, CASE WHEN s.indicator >= 0.5 THEN 'BUY' ELSE 'SELL' END AS signal, d.change
  FROM days d JOIN signals s ON s.news_date = (SELECT max(news_date) FROM signals WHERE news_date < d.date)
)
SELECT date, news_date, indicator, signal, signal = 'SELL' AS held, change,
       product(CASE WHEN signal = 'SELL' THEN 1 + change / 100 ELSE 1 END) OVER (ORDER BY date) AS strategy,
       product(1 + change / 100) OVER (ORDER BY date) AS benchmark
FROM followed"""

NEWS_EVENT_STUDY_SQL = f"""WITH {SCORES_CTE.strip()},
{MARKET_CTE.strip()},
news AS (SELECT date, avg(weight) AS indicator FROM scores GROUP BY date),
usual AS (SELECT avg(indicator) AS m, stddev_samp(indicator) AS sd FROM news),
events AS (
  SELECT date, CASE WHEN indicator > m THEN 'good' ELSE 'bad' END AS event FROM news, usual WHERE abs(indicator - m) > 2 * sd
), days AS (
  SELECT symbol, date, avg(change) AS change, row_number() OVER (PARTITION BY symbol ORDER BY date) AS pos FROM returns WHERE change IS NOT NULL GROUP BY 1, 2
), usual_change AS (SELECT symbol, avg(change) AS m, max(pos) AS last FROM days GROUP BY 1),
starts AS (
  SELECT u.symbol, e.event, e.date, (SELECT min(pos) FROM days d WHERE d.symbol = u.symbol AND d.date >= e.date) AS pos, u.m, u.last FROM events e, usual_change u
)
SELECT s.symbol, s.event, CAST(d.pos - s.pos AS INTEGER) AS day, count(*) AS n, avg(d.change) - any_value(s.m) AS abnormal,
       CASE WHEN min(d.change) < max(d.change) THEN (avg(d.change) - any_value(s.m)) / (stddev_samp(d.change) / sqrt(count(*))) END AS t_stat
FROM starts s JOIN days d ON d.symbol = s.symbol AND d.pos BETWEEN s.pos - 5 AND s.pos + 5
WHERE s.pos > 5 AND s.pos + 5 <= s.last GROUP BY 1, 2, 3"""

SENTIMENT_DRIVERS_SQL = f"""WITH {CORPUS_CTE.strip()},
months AS (SELECT origin, date_trunc('month', date) AS month, count(*) AS n FROM cleaned GROUP BY 1, 2),
words AS (
  SELECT origin, date_trunc('month', date) AS month, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\\pL\\p{{Nd}}]+')) AS token FROM cleaned
), rates AS (
  SELECT m.origin, m.month, l.token, l.weight, (SELECT count(*) FROM words w WHERE w.origin = m.origin AND w.month = m.month AND w.token = l.token) / m.n AS rate
  FROM months m, (SELECT DISTINCT token, weight FROM sentiment_lexicon WHERE model_id = 1) l
), moves AS (
  SELECT a.origin, CAST(a.month AS DATE) AS month, a.token, round(a.weight * (a.rate - b.rate), 9) AS contribution
  FROM rates a JOIN rates b ON b.origin = a.origin AND b.token = a.token AND b.month = a.month - INTERVAL 1 MONTH
)
SELECT origin, month, CAST(row_number() OVER (PARTITION BY origin, month ORDER BY abs(contribution) DESC, token) AS INTEGER) AS rank, token, contribution
FROM moves WHERE contribution <> 0 QUALIFY rank <= 10"""

STORY_LEADERS_SQL = f"""WITH {CORPUS_CTE.strip()},
lines AS (
  SELECT origin, date, pos, list_sort(list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '[\\pL\\p{{Nd}}]+'))) AS words FROM cleaned
), printed AS (
  SELECT origin, date, words, count(*) AS n FROM lines GROUP BY ALL
), told AS (
  SELECT a.origin, a.date, a.words, a.n, bool_or(b.date < a.date) AS after, bool_or(b.date > a.date) AS before, bool_or(b.date = a.date) AS same
  FROM printed a LEFT JOIN printed b ON b.date BETWEEN a.date - 2 AND a.date + 2 AND a.origin <> b.origin AND len(a.words) > 0
   AND 17 * len(list_intersect(a.words, b.words)) >= 7 * (len(a.words) + len(b.words))
  GROUP BY ALL
)
SELECT origin, CAST(sum(n) AS BIGINT) AS n_lines, CAST(coalesce(sum(n) FILTER (before AND NOT after), 0) AS BIGINT) AS led,
       CAST(coalesce(sum(n) FILTER (after), 0) AS BIGINT) AS followed,
       CAST(coalesce(sum(n) FILTER (same AND NOT before AND NOT after), 0) AS BIGINT) AS same_day,
       CAST(coalesce(sum(n) FILTER (same IS NULL), 0) AS BIGINT) AS alone
FROM told GROUP BY origin"""
