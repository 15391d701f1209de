"""All stages over one small folder of tables. Texts are made up for the test, toxic words included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketmood.llm import exact_dedup, source_mix, url_filter

#: The names after ``n_chars`` clash with names inside the stages.
DOCS = "doc_id long, text string, lang string, source string, n_chars long, _id string, _sha string, row int, score double, `a.b` int"
EXTRA = ("own id", "own sha", 5, 0.25, 6)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    common = [f"word{i}" for i in range(300)]
    out = [" ".join(rng.choices(common, k=rng.randint(20, 90))) for _ in range(150)]
    toxic = [" ".join(rng.choices(common, k=20) + rng.choices(["zarg", "blorf", "quib"], k=12)) for _ in range(40)]
    near = [f"{t} extra" for t in out[:10]]
    return out, toxic, near


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    plain, toxic, near = texts
    base = str(tmp_path_factory.mktemp("tables"))
    every = [*plain, *toxic, *near, *plain[:20], *[plain[30]] * 50, "", None, "ñ " * 20_000]
    docs = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), *EXTRA) for i, t in enumerate(every)]
    docs += [docs[5], (None, "a row without any id", None, None, None, *EXTRA)]
    spark.createDataFrame(docs, DOCS).write.parquet(f"{base}/documents.parquet")
    labels = [(i, 1, int(150 <= i < 190)) for i in range(0, 190, 2)] + [(1, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return base


def test_stages(spark, tables, texts):
    plain, toxic, near = texts
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        path = f"{tables}/after-{name.replace(' ', '-')}"
        stage(spark, docs, tables).write.parquet(path)
        columns, docs = docs.columns, spark.read.parquet(path)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            assert docs.where("_id <> 'own id' or _sha <> 'own sha' or row <> 5 or score <> 0.25 or `a.b` <> 6").count() == 0
            seen[name] = [r.text for r in docs.select("text").collect()]
    assert not set(seen["toxicity"]) & set(toxic) and set(plain + near) <= set(seen["toxicity"])
    distinct = seen["exact duplicates"]
    assert len(distinct) == len({t or "" for t in distinct}) and set(plain + near) <= set(distinct)
    apart = seen["near duplicates"]
    assert all((t in apart) != (f"{t} extra" in apart) for t in plain[:10]) and set(plain[10:]) <= set(apart)
    assert set(seen["source mix"]) <= set(apart)
    assert docs.columns == ["doc_id", "source", "n_pieces", "ids"] and docs.count() == len(seen["source mix"])
    assert docs.where("n_pieces = 0").count() == 0
    assert corpus_pipeline.run(spark, tables).count() == docs.count()


def test_clashing_names(spark):
    rows = [(1, "x y", "s", "https://a.example.net/b", "k", "f"), (2, "x y", "s", None, "k", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, url string, keys string, found string")
    docs = docs.withColumns({"rule": F.lit("replaced"), "_keys": F.lit("kept"), "times": F.lit("t"), "copies": F.lit("c")})
    judged = url_filter.judge_urls(docs, url_filter.rule_table(spark)).collect()
    assert [(r.keys, r._keys, r.found, r.verdict) for r in judged] == [("k", "kept", "f", "block"), ("k", "kept", "f", "allow")]
    kept, = exact_dedup.drop_exact_duplicates(docs).collect()
    assert (kept.doc_id, kept._keys, kept.copies) == (2, "kept", "c")
    assert {r.times for r in source_mix.mixed_documents(docs).collect()} == {"t"}


def test_many_sources(spark, monkeypatch):
    """Sources beyond the broadcast limit are joined by a shuffle, with the same result."""
    docs = spark.createDataFrame([(i, "w " * (i % 40), f"s{i % 70}") for i in range(400)], "doc_id long, text string, source string")
    few = sorted(source_mix.taken_words(docs, block_words=16).collect())
    monkeypatch.setattr(source_mix, "MAX_SOURCES", 10)
    assert sorted(source_mix.taken_words(docs, block_words=16).collect()) == few
