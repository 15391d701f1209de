"""Panel-level jobs against their reference SQL, on the sf0.01 tables and on the odd copy."""

import re

import pytest

from marketmood.plans import study, study_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "news_market_panel": study_sql.NEWS_MARKET_PANEL_SQL,
    "align_panel": study_sql.ALIGN_PANEL_SQL,
    "origin_slice": study_sql.ORIGIN_SLICE_SQL,
    "complete_rows": study_sql.COMPLETE_ROWS_SQL,
    "complete_calendar": study_sql.COMPLETE_CALENDAR_SQL,
    "neutral_fill": study_sql.NEUTRAL_FILL_SQL,
    "calendar_keys": study_sql.CALENDAR_KEYS_SQL,
    "weekly_means": study_sql.WEEKLY_MEANS_SQL,
    "same_day_correlation": study_sql.SAME_DAY_CORRELATION_SQL,
    "weekly_correlation": study_sql.WEEKLY_CORRELATION_SQL,
    "day_lag_pairs": study_sql.DAY_LAG_PAIRS_SQL,
    "day_lag_correlation": study_sql.DAY_LAG_CORRELATION_SQL,
    "week_lag_pairs": study_sql.WEEK_LAG_PAIRS_SQL,
    "week_lag_correlation": study_sql.WEEK_LAG_CORRELATION_SQL,
    "linear_fit": study_sql.LINEAR_FIT_SQL,
    "correlation_report": study_sql.CORRELATION_REPORT_SQL,
    "yearless_correlation_report": study_sql.YEARLESS_CORRELATION_REPORT_SQL,
    "outlet_lead_lag_scan": study_sql.OUTLET_LEAD_LAG_SCAN_SQL,
    "instrument_origin_correlations": study_sql.INSTRUMENT_ORIGIN_CORRELATIONS_SQL,
    "filled_daily_panel": study_sql.FILLED_DAILY_PANEL_SQL,
    "daily_indicator": study_sql.DAILY_INDICATOR_SQL,
    "trade_signal": study_sql.TRADE_SIGNAL_SQL,
    "label_hits": study_sql.LABEL_HITS_SQL,
    "next_day_return": study_sql.NEXT_DAY_RETURN_SQL,
    "two_day_return": study_sql.TWO_DAY_RETURN_SQL,
    "hit_rate": study_sql.HIT_RATE_SQL,
    "signal_hit_rates": study_sql.SIGNAL_HIT_RATES_SQL,
    "weekly_chart_tables": study_sql.WEEKLY_CHART_TABLES_SQL,
    "chart_line_fits": study_sql.CHART_LINE_FITS_SQL,
    "export_panel_csv": study_sql.EXPORT_PANEL_CSV_SQL,
    "read_score_files": study_sql.READ_SCORE_FILES_SQL,
    "date_scores": study_sql.DATE_SCORES_SQL,
    "union_score_batches": study_sql.UNION_SCORE_BATCHES_SQL,
    "normalise_scores": study_sql.NORMALISE_SCORES_SQL,
    "market_returns": study_sql.MARKET_RETURNS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_dir, duck, name):
    got = getattr(study, name)(spark, sf_dir).collect()
    want = duck.execute(CASES[name]).fetchall()
    assert_same_rows(got, want, name)


@pytest.mark.parametrize("name", ["news_market_panel", "correlation_report", "signal_hit_rates", "filled_daily_panel",
                                  "market_returns", "read_score_files", "instrument_origin_correlations"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(study, name)(spark, odd_dir).collect()
    want = duck_for(odd_dir).execute(CASES[name]).fetchall()
    assert_same_rows(got, want, name)


def test_buy_convention_flips_accuracy(spark, sf_dir):
    sell = {r.horizon: r for r in study.hit_rate(spark, sf_dir).collect()}
    buy = {r.horizon: r for r in study.hit_rate(spark, sf_dir, up_signal="BUY").collect()}
    for h, r in sell.items():
        assert r.total == buy[h].total
        assert r.accuracy + buy[h].accuracy == pytest.approx(1.0)


def test_normalised_weights_span_unit_interval(spark, sf_dir):
    row = study.normalise_scores(spark, sf_dir).agg({"weight": "min"}).first()[0], \
        study.normalise_scores(spark, sf_dir).agg({"weight": "max"}).first()[0]
    assert row == (0.0, 1.0)


def test_line_fit_r2_is_squared_correlation(spark, sf_dir):
    r = study.same_day_correlation(spark, sf_dir).first().r
    fit = study.linear_fit(spark, sf_dir).first()
    assert fit.r2 == pytest.approx(r * r)


def test_scores_are_paired_with_instruments_after_the_shuffle(spark, sf_dir):
    plan = study.align_panel(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    keys = re.search(r"(?:Merge|Hash)Join \[([^\]]*)\]", plan).group(1)
    assert keys.startswith("date") and "symbol" not in keys
