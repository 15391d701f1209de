"""Odd inputs that jobs must survive: broken pages, constant series, blanks, second runs."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from marketmood.functions.stats import pearson
from marketmood.functions.text import nfc, visible_lines
from marketmood.operators.html_tree import Element, _Builder
from marketmood.operators.kmeans import centres
from marketmood.operators.pages import front_page_corpus
from marketmood.operators.regression import linear_fit
from marketmood.plans import text
from marketmood.sources.panel_csv import read_panel_csv, write_panel_csv


def test_quotes_and_long_tags_do_not_swallow_text(spark):
    pages = ["<p title=it's>uno</p><p>dos</p><p>it's tres</p>", "<p " + "a" * 1_000_000 + ">uno</p>", "<p a='>'>uno</p>"]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").select("i", visible_lines("html").alias("l")).orderBy("i")
    assert [r.l for r in rows.collect()] == [["uno", "dos", "it's tres"], ["uno"], ["uno"]]


def test_deep_and_unknown_markup():
    builder = _Builder()
    builder.feed("<![foo[ x ]]>" + "<span>" * 100_000 + "hola")
    builder.close()
    assert isinstance(builder.root, Element) and builder.root.text() == "hola"
    assert sum(1 for _ in builder.root.iter()) == 100_000


def test_nfc_without_combining_marks(spark):
    df = spark.createDataFrame([("한",), ("ά",), ("é",)], "t string")
    assert [r[0] for r in df.select(nfc("t")).collect()] == ["한", "ά", "é"]


def test_rounding_noise_is_not_variance(spark):
    df = spark.createDataFrame([(0.1, 1.0), (0.1 + 1.4e-17, 2.0), (0.30000000000000004 - 0.2, 3.0)], "x double, y double")
    assert df.agg(pearson("x", "y")).first()[0] is None
    assert df.agg(pearson(F.col("y") * 2, "y")).first()[0] == 1.0


def test_ties_go_to_the_lower_cluster(spark):
    points = spark.createDataFrame([(float(w), 0.0) for w in (6, 7, 8, 11)], "weight double, change double")
    assert [(r.weight, r.size) for r in centres(points, [2]).orderBy("cluster").collect()] == [(7.0, 3), (11.0, 1)]


def test_panel_csv_keeps_blanks(spark, tmp_path):
    panel = spark.createDataFrame([(" a ", 0.5, 1.0)], "origin string, weight double, change double").withColumn("date", F.lit("2020-01-02").cast("date"))
    write_panel_csv(panel, f"{tmp_path}/panel")
    assert read_panel_csv(spark, f"{tmp_path}/panel").first()["origin"] == " a "


def test_incremental_scores_run_again(spark, sf_dir, tmp_path):
    first = text.incremental_daily_scores(spark, sf_dir, out_dir=str(tmp_path))
    stored = text.read_daily_store(spark, f"{tmp_path}/daily_scores")
    n = stored.count()
    rows = first.count()
    assert rows > 0 and text.incremental_daily_scores(spark, sf_dir, out_dir=str(tmp_path)).count() == rows
    assert text.incremental_daily_scores(spark, sf_dir, None, str(tmp_path)).count() == 0
    again = text.read_daily_store(spark, f"{tmp_path}/daily_scores")
    assert again.count() == n == again.select("origin", "date").distinct().count()


def test_a_new_store_is_scored_in_one_pass(spark, tmp_path, monkeypatch):
    long = " y nada mas que decir hoy en la economia"
    at = lambda hour: dt.datetime(2020, 2, 1, hour)
    lines = [  # made-up lines
        (1, "a/20200101.txt", 1, "sube" + long, at(1)), (1, "a/20200101.txt", 1, "sube" + long, at(1)),  # a repeated id
        (2, "a/20200102.txt", 1, "cae" + long, at(1)), (3, "a/20200102.txt", 1, "sube" + long, at(2)),  # captured again
        (4, "a/20200103.txt", 1, "cae" + long, at(1)), (5, "a/20200103.txt", 2, None, at(1)),
        (6, "b/20200103.txt", 1, "corta", at(1)), (7, "b/notas.txt", 1, "sube" + long, at(1)), (8, None, 1, "sube" + long, at(1)),
    ]
    tables = {
        "news_lines": (lines, "line_id long, path string, line_no int, text string, captured_at timestamp_ntz"),
        "sentiment_models": ([(1, 0.0)], "model_id long, bias double"),
        "sentiment_lexicon": ([(1, "sube", 1.0), (1, "cae", -1.0)], "model_id long, token string, weight double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    passes, score = [], text.daily_scores
    monkeypatch.setattr(text, "daily_scores", lambda *args, **given: passes.append(given) or score(*args, **given))
    later = text.incremental_daily_scores(spark, str(tmp_path), "2020-01-02", f"{tmp_path}/out").collect()
    assert len(passes) == 1
    up = lambda z: pytest.approx(1 / (1 + math.exp(-z)))
    assert [tuple(r) for r in later] == [("a", dt.date(2020, 1, 3), up(-1), 1)]
    stored = text.read_daily_store(spark, f"{tmp_path}/out/daily_scores").orderBy("date").collect()
    assert [tuple(r) for r in stored] == [("a", dt.date(2020, 1, day), up(z), 1) for day, z in ((1, 2), (2, 1), (3, -1))]


@pytest.mark.parametrize("job", [text.export_score_files, text.fit_lexicon_model, text.learned_daily_sentiment])
def test_jobs_run_again_into_the_same_folder(spark, odd_dir, tmp_path, job):
    first, second = (job(spark, odd_dir, out_dir=str(tmp_path)) for _ in range(2))
    assert first.count() == second.count() > 0


def test_constant_sentiment_has_no_line(spark):
    days = spark.range(2000).selectExpr("id div 7 as week", "0.1D as weight", "cast(id % 5 as double) as change")
    weeks = days.groupBy("week").agg(F.avg("weight").alias("weight"), F.avg("change").alias("change"))
    line = linear_fit(weeks).first()
    assert (line.slope, line.intercept, line.r2, line.n) == (None, None, None, 286)


def test_front_page_corpus_reads_the_latest_usable_fetch(spark):
    day = lambda hour: dt.datetime(2019, 3, 4, hour)
    rows = [  # made-up pages
        (1, "diario", "u", day(8), 200, "<p>old</p>"),
        (2, "diario", "u", day(9), 200, "<p>first</p><p>second</p>"),
        (3, "diario", "u", day(10), 503, None),
        (4, "gaceta", "u", day(7), 200, ""),
    ]
    fetched = spark.createDataFrame(rows, "page_id long, origin string, url string, fetched_at timestamp_ntz, status int, html string")
    got = [tuple(r) for r in front_page_corpus(fetched).orderBy("pos").collect()]
    assert got == [("diario", dt.date(2019, 3, 4), 1, "first"), ("diario", dt.date(2019, 3, 4), 2, "second")]
