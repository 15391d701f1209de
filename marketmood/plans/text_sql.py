"""Reference SQL (DuckDB dialect) for the text jobs, over the input tables registered as views
under their own names."""

from __future__ import annotations

from marketmood.plans.study_sql import MARKET_CTE

CORPUS_CTE = """
line_rows AS (
  SELECT line_id, path, line_no, text, captured_at, split_part(path, '/', 1) AS origin,
         regexp_replace(regexp_extract(path, '[^/]*$'), '[^0-9]', '', 'g') AS digits
  FROM news_lines
), line_dated AS (
  SELECT *, CASE WHEN length(digits) = 8 THEN CAST(try_strptime(digits, '%Y%m%d') AS DATE) END AS date
  FROM line_rows
), latest AS (
  SELECT * FROM line_dated WHERE date IS NOT NULL
  QUALIFY captured_at = max(captured_at) OVER (PARTITION BY path)
), corpus AS (
  SELECT origin, date,
         CAST(row_number() OVER (PARTITION BY origin, date ORDER BY path, line_no, line_id) AS INTEGER) AS pos,
         text
  FROM latest
), cleaned AS (
  SELECT origin, date, pos, lower(text) AS text FROM corpus
  WHERE length(text) > 30 AND NOT contains(text, 'Redacción:') AND NOT contains(text, 'mostrar/ocultar')
    AND NOT contains(text, 'EXPANSIÓN')
)"""


def _scored(lines: str, model: str = "supplied") -> str:
    """Line scores of ``lines`` under the supplied model 1 or the fitted model."""
    if model == "supplied":
        weights = "(SELECT DISTINCT token, weight FROM sentiment_lexicon WHERE model_id = 1)"
        bias = "(SELECT bias FROM sentiment_models WHERE model_id = 1)"
    else:
        weights = "(SELECT token, weight FROM fitted)"
        bias = "(SELECT max(bias) FROM fitted)"
    return f""", line_tokens AS (
  SELECT origin, date, pos, unnest(regexp_extract_all(lower(nfc_normalize(text)), '[\\pL\\p{{Nd}}]+')) AS token
  FROM {lines}
), line_sums AS (
  SELECT t.origin, t.date, t.pos, sum(w.weight) AS z
  FROM line_tokens t JOIN {weights} w ON w.token = t.token GROUP BY 1, 2, 3
), scored AS (
  SELECT l.origin, l.date, l.pos, 1.0 / (1.0 + exp(-({bias} + coalesce(s.z, 0.0)))) AS score
  FROM {lines} l LEFT JOIN line_sums s ON s.origin = l.origin AND s.date = l.date AND s.pos = l.pos
), kept AS (SELECT * FROM scored WHERE score >= 0.1
), daily AS (
  SELECT origin, date, avg(score) AS weight, count(*) AS n_lines FROM kept GROUP BY 1, 2
)"""


_CORPUS = "WITH " + CORPUS_CTE.strip()

READ_CORPUS_SQL = _CORPUS + " SELECT origin, date, pos, text FROM corpus"
WRITE_CORPUS_SQL = READ_CORPUS_SQL
CLEAN_LINES_SQL = _CORPUS + " SELECT origin, date, pos, text FROM cleaned"
CLEAN_CORPUS_SQL = _CORPUS + """
SELECT origin, date, CAST(row_number() OVER (PARTITION BY origin, date ORDER BY pos) AS INTEGER) AS pos, text
FROM cleaned"""
SINCE_CHECKPOINT_SQL = _CORPUS + " SELECT origin, date, pos, text FROM corpus WHERE date > DATE '2019-07-03'"

SCORE_LINES_SQL = _CORPUS + _scored("corpus") + " SELECT origin, date, pos, score FROM scored"
FILTER_SCORES_SQL = _CORPUS + _scored("corpus") + " SELECT origin, date, pos, score FROM kept"
DAILY_SENTIMENT_SQL = _CORPUS + _scored("corpus") + " SELECT origin, date, weight, n_lines FROM daily"
DAILY_SENTIMENT_SCORES_SQL = _CORPUS + _scored("cleaned") + " SELECT origin, date, weight, n_lines FROM daily"
INCREMENTAL_DAILY_SCORES_SQL = DAILY_SENTIMENT_SCORES_SQL + " WHERE date > DATE '2019-07-03'"
STREAMING_DAILY_SENTIMENT_SQL = DAILY_SENTIMENT_SCORES_SQL
EXPORT_SCORE_FILES_SQL = _CORPUS + _scored("cleaned") + " SELECT origin, date, weight FROM daily"

FITTED_CTE = """
labelled AS (
  SELECT example_id, label, regexp_extract_all(lower(nfc_normalize(text)), '[\\pL\\p{Nd}]+') AS toks
  FROM sentiment_labels WHERE label IN (0, 1)
), class_rows AS (
  SELECT count(*) FILTER (WHERE label = 1) AS rows1, count(*) FILTER (WHERE label = 0) AS rows0 FROM labelled
), token_rows AS (
  SELECT label, unnest(toks) AS token FROM labelled
), token_counts AS (
  SELECT token, count(*) FILTER (WHERE label = 1) AS n1, count(*) FILTER (WHERE label = 0) AS n0
  FROM token_rows GROUP BY token
), totals AS (
  SELECT sum(n1) AS tot1, sum(n0) AS tot0, count(*) AS vocab FROM token_counts
), fitted AS (
  SELECT token,
         ln((n1 + 1) / (tot1 + vocab)) - ln((n0 + 1) / (tot0 + vocab)) AS weight,
         ln(rows1 / rows0) AS bias
  FROM token_counts, totals, class_rows WHERE rows1 > 0 AND rows0 > 0
)"""

FIT_LEXICON_MODEL_SQL = "WITH " + FITTED_CTE.strip() + " SELECT token, weight, bias FROM fitted"

LEARNED_DAILY_SENTIMENT_SQL = (
    "WITH " + FITTED_CTE.strip() + ",\n" + CORPUS_CTE.strip() + _scored("cleaned", "fitted")
    + " SELECT origin, date, weight, n_lines FROM daily"
)

TEXT_TO_MARKET_PANEL_SQL = (
    _CORPUS + _scored("cleaned") + ",\n" + MARKET_CTE.strip() + """,
bounds AS (SELECT min(weight) AS lo, max(weight) AS hi FROM daily),
norm AS (SELECT origin, date, CASE WHEN hi > lo THEN (weight - lo) / (hi - lo) END AS weight FROM daily, bounds)
SELECT coalesce(n.date, m.date) AS date, n.origin, n.weight, m.change
FROM norm n FULL JOIN (SELECT date, change FROM returns WHERE symbol = 'MRC40') m ON n.date = m.date"""
)
