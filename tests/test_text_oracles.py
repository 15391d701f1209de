"""Text jobs against their reference SQL."""

import pytest

from marketmood.plans import text, text_sql
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = {
    "read_corpus": text_sql.READ_CORPUS_SQL,
    "write_corpus": text_sql.WRITE_CORPUS_SQL,
    "clean_lines": text_sql.CLEAN_LINES_SQL,
    "clean_corpus": text_sql.CLEAN_CORPUS_SQL,
    "since_checkpoint": text_sql.SINCE_CHECKPOINT_SQL,
    "score_lines": text_sql.SCORE_LINES_SQL,
    "filter_scores": text_sql.FILTER_SCORES_SQL,
    "daily_sentiment": text_sql.DAILY_SENTIMENT_SQL,
    "daily_sentiment_scores": text_sql.DAILY_SENTIMENT_SCORES_SQL,
    "incremental_daily_scores": text_sql.INCREMENTAL_DAILY_SCORES_SQL,
    "export_score_files": text_sql.EXPORT_SCORE_FILES_SQL,
    "fit_lexicon_model": text_sql.FIT_LEXICON_MODEL_SQL,
    "learned_daily_sentiment": text_sql.LEARNED_DAILY_SENTIMENT_SQL,
    "text_to_market_panel": text_sql.TEXT_TO_MARKET_PANEL_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_dir, duck, name):
    got = getattr(text, name)(spark, sf_dir).collect()
    want = duck.execute(CASES[name]).fetchall()
    assert_same_rows(got, want, name)


@pytest.mark.parametrize("name", ["read_corpus", "clean_corpus", "daily_sentiment_scores", "fit_lexicon_model"])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name):
    got = getattr(text, name)(spark, odd_dir).collect()
    want = duck_for(odd_dir).execute(CASES[name]).fetchall()
    assert_same_rows(got, want, name)
