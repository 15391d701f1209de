"""The research jobs against reference SQL, brute force and the laws that they obey."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketmood.operators import model_evaluation, walk_forward, word_trends
from marketmood.plans import inputs, research, research_sql
from marketmood.plans.pages import archive_headline_corpus
from marketmood.sources.quote_files import MissingColumn, read_quote_files
from tests.compare import assert_same_rows
from tests.conftest import duck_for


@pytest.mark.parametrize("name", ["walk_forward_backtest", "sentiment_drivers", "news_event_study", "story_leaders"])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_jobs_match_sql(spark, request, name, folder):
    tables = request.getfixturevalue(folder)
    got = getattr(research, name)(spark, tables).collect()
    assert_same_rows(got, duck_for(tables).execute(getattr(research_sql, f"{name.upper()}_SQL")).fetchall(), name)


# --- model evaluation: headlines and labels are made up for the test ---------------------------

LABELLED = [
    ("ana", "sube la bolsa", 1), ("ana", "cae la bolsa", 0), ("ana", "sube", 1), ("ana", "sube", 0), ("ana", "", 1),
    ("ben", "cae el paro", 1), ("ben", "cae la bolsa", 0), ("ben", "Sube el paro", 0), ("ben", "cae la bolsa", 1),
    ("cruz", "la bolsa sube sube", 1), ("cruz", "nada", None), ("cruz", "el paro", 0), ("dora", "sube", 1), ("dora", "!", 0),
]


def learned(rows):
    """Token weights and bias from ``(text, label)``, or None without both classes."""
    counts = {c: Counter(t for text, label in rows if label == c for t in text.lower().replace("!", "").split()) for c in (0, 1)}
    n = [sum(label == c for _, label in rows) for c in (0, 1)]
    if not all(n):
        return None
    known = set(counts[0]) | set(counts[1])
    size = [sum(counts[c].values()) + len(known) for c in (0, 1)]
    return {t: math.log((counts[1][t] + 1) / size[1]) - math.log((counts[0][t] + 1) / size[0]) for t in known}, math.log(n[1] / n[0])


def figures(scored):
    pairs = [(a > b) + (a == b) / 2 for a, x in scored for b, y in scored if x == 1 and y == 0]
    return len(scored), sum((s >= 0.5) == (label == 1) for s, label in scored) / len(scored), sum(pairs) / len(pairs)


def test_texts_and_words_are_not_broadcast(spark):
    labelled = spark.createDataFrame(LABELLED, "annotator string, text string, label int").where("label is not null")
    rows = labelled.groupBy("annotator", "text").agg(F.count_if(F.col("label") == 1).alias("n1"), F.count_if(F.col("label") == 0).alias("n0"))
    plan = model_evaluation.held_out_scores(rows)._jdf.queryExecution().executedPlan().toString()
    joins = re.findall(r"BroadcastHashJoin \[([^\]]*)\]", plan)
    assert joins and not [keys for keys in joins if "text" in keys or "token" in keys]


def test_models_are_judged_on_unseen_headlines(spark):
    rows = [r for r in LABELLED if r[2] is not None]
    score = lambda model, text: round(1 / (1 + math.exp(-(model[1] + sum(model[0].get(t, 0) for t in text.lower().replace("!", "").split())))), 9)
    held_out = []
    for who in {r[0] for r in rows}:
        own = {text for a, text, _ in rows if a == who}
        if model := learned([(text, label) for a, text, label in rows if text not in own]):
            held_out += [(score(model, text), label) for a, text, label in rows if a == who]
    supplied = ({"sube": 1.0, "cae": -0.5}, 0.1)
    want = {"fitted": figures(held_out), "7": figures([(score(supplied, text), label) for _, text, label in rows])}
    labels = spark.createDataFrame(LABELLED, "annotator string, text string, label int")
    models = spark.createDataFrame([(7, 0.1)], "model_id long, bias double")
    lexicon = spark.createDataFrame([(7, "sube", 1.0), (7, "cae", -0.5), (7, "cae", -0.5), (8, "cae", 9.0)], "model_id long, token string, weight double")
    got = {r.model: (r.n, r.accuracy, r.auc) for r in model_evaluation.evaluate_models(labels, models, lexicon).collect()}
    assert got.keys() == want.keys() and all(got[m] == pytest.approx(want[m]) for m in want)
    swapped = labels.withColumn("label", 1 - F.col("label"))
    again = {r.model: r.auc for r in model_evaluation.evaluate_models(swapped, models, lexicon).collect()}
    assert again["7"] == pytest.approx(1 - want["7"][2])
    none = model_evaluation.evaluate_models(labels.where("label = 1"), models, lexicon).collect()
    assert {(r.model, r.n, r.auc) for r in none} == {("7", 7, None), ("fitted", 0, None)}


# --- backtest ------------------------------------------------------------------------------------

def test_later_news_and_quotes_change_nothing(spark, sf_dir):
    scores, returns = inputs.score_rows(spark, sf_dir).scores, inputs.market_rows(spark, sf_dir, ["MRC40"]).returns
    until = "date < '2018-03-01'"
    early = walk_forward.walk_forward(scores.where(until), returns.where(until)).collect()
    assert len(early) > 300 and sorted(early) == sorted(walk_forward.walk_forward(scores, returns).where(until).collect())


# --- tests of causality and chance ---------------------------------------------------------------


def panel_of(spark, series):
    """A daily panel in which every day of a week has the week's values."""
    rows = [(name, week * 7 + day, float(s), float(c)) for name, (news, market) in series.items() for week, (s, c) in enumerate(zip(news, market)) for day in range(7)]
    days = spark.createDataFrame(rows, "origin string, day int, weight double, change double")
    return days.select("origin", F.date_add(F.lit("2017-01-02").cast("date"), F.col("day")).alias("date"), "weight", "change")


# --- learning from the market --------------------------------------------------------------------


# --- headlines to panel --------------------------------------------------------------------------

def test_archive_headline_panel(spark, sf_dir, tmp_path):
    """Daily means of line scores worked out in Python, on a calendar without gaps."""
    got = research.archive_headline_panel(spark, sf_dir, out_dir=str(tmp_path)).collect()
    duck = duck_for(sf_dir)
    weights = dict(duck.execute("SELECT DISTINCT token, weight FROM sentiment_lexicon WHERE model_id = 1").fetchall())
    bias, = duck.execute("SELECT bias FROM sentiment_models WHERE model_id = 1").fetchone()
    daily = defaultdict(list)
    for r in archive_headline_corpus(spark, sf_dir).collect():
        words = re.findall(r"[^\W_]+", unicodedata.normalize("NFC", r.text).lower())
        score = 1 / (1 + math.exp(-(bias + sum(weights.get(w, 0) for w in words))))
        if score >= 0.1:
            daily[r.origin, r.date].append(score)
    means = {k: sum(v) / len(v) for k, v in daily.items()}
    low, high = min(means.values()), max(means.values())
    found = defaultdict(list)
    for r in got:
        found[r.origin, r.date].append(r.weight)
    for key, mean in means.items():
        assert set(map(lambda w: round(w, 9), found[key])) == {round((mean - low) / (high - low), 9)}
    assert all(set(v) == {0.5} for k, v in found.items() if k not in means)
    for origin in {o for o, _ in means}:
        days = sorted(d for o, d in found if o == origin)
        assert (days[-1] - days[0]).days == len(days) - 1
    assert {p.name for p in tmp_path.iterdir()} == {"headlines", "daily_scores", "complete", "filled"}


# --- quote files -----------------------------------------------------------------------------------

def test_quote_files_are_read_by_their_own_headers(spark, tmp_path):
    """Made-up downloads: reordered, missing and further columns, quotes, commas, blanks and repeated rows."""
    files = {
        "AAA/1": 'Date,Price,Open,High,Low,Vol.,Change %\n"Jul 02, 2019","8,923.25",1,2,3,-, 1.20% \n"Jul 02, 2019","8,923.25",1,2,3,-, 1.20% \n',
        "AAA/2": '\ufeff"Change %","Note, long",Date\n-0.5%,"says ""hi"", twice",2019-07-03\n"",x,\n',
        "007/1": "Date,Change %\n", "B B/1": "Date,Extra,More,Change %,Vol.,Low,High,Open,Price,End\nd,e,m,c,v,l,h,o,p,x\n",
    }
    for name, text in files.items():
        path = tmp_path / "quotes" / f"symbol={name}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8")
    got = sorted((tuple(r) for r in read_quote_files(spark, str(tmp_path / "quotes")).collect()), key=str)
    row = ("AAA", "Jul 02, 2019", "8,923.25", "1", "2", "3", "-", " 1.20% ")
    assert got == sorted([row, row, ("AAA", "2019-07-03", *[None] * 5, "-0.5%"), ("AAA", *[None] * 7), ("B B", "d", "p", "o", "h", "l", "v", "c")], key=str)
    (tmp_path / "quotes" / "symbol=AAA" / "3.csv").write_text("Date,Change\n1,2\n")
    with pytest.raises(MissingColumn, match="Change %"):
        read_quote_files(spark, str(tmp_path / "quotes"))


# --- stories told by several outlets: lines are made up for the test -----------------------------


def test_sentiment_drivers_cut_texts_into_words_once(spark, sf_dir):
    plan = research.sentiment_drivers(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert len(set(re.findall(r"ArrowEvalPython.*", plan))) == 1 and plan.count("Generate explode(concat(") == 1


def test_market_models_read_texts_once(spark, sf_dir, tmp_path):
    """Words are stored before the models are learned, so no text is cut again."""
    research.market_trained_sentiment(spark, sf_dir, out_dir=str(tmp_path))
    folder, = (tmp_path / "words").iterdir()
    plan = word_trends.market_trained_scores(spark.read.parquet(str(folder)))._jdf.queryExecution().executedPlan().toString()
    assert "_nfc_batch" not in plan and "regexp_extract_all" not in plan
