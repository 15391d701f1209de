"""Benchmark passages in documents against a search at every place. All texts are made up for the test."""

import random
import re

import pytest

from marketmood.llm import decontamination

DOCS = "doc_id long, text string, words long, items string"  # the last two clash with inner names
ITEMS = "item_id long, text string, `window` string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def searched(docs, items, window):
    runs = [(tuple(w[i:i + window]), str(n)) for n, text, *_ in items if (w := words(text)) for i in range(max(1, len(w) - window + 1))]
    out = []
    for doc_id, text, *_ in docs:
        own, hit, found = words(text), set(), set()
        for run, item in runs:
            for i in range(len(own) - len(run) + 1):
                if tuple(own[i:i + len(run)]) == run:
                    hit |= set(range(i, i + len(run)))
                    found.add(item)
        out.append((str(doc_id), len(own), len(hit), sorted(found - {"None"})))
    return sorted(out)


@pytest.fixture(scope="module")
def tables():
    rng = random.Random(8)
    letters = ["a", "b", "the", "É", "é", "x1", "Of", "ß"]
    items = [(i, " ".join(rng.choices(letters, k=rng.choice([3, 9, 10, 11, 25])))) for i in range(12)]
    items += [(20, "The"), (21, "two words"), (22, ""), (23, None), (24, "!!"), (3, "repeated id with ten words or more in its text now"), (None, "without any id at all"), items[0]]
    docs = [(i, " ".join(rng.choices(letters, k=rng.randint(0, 60)))) for i in range(50)]
    docs += [(100 + i, f"before, {items[i % 12][1].upper().replace(' ', ' - ')} after") for i in range(24)]
    docs += [(200, " ".join(rng.choices(letters, k=3000))), (201, None), (202, ""), (203, "..."), (204, "so WITHOUT any id; at all"), docs[3], (3, "same id, two words")]
    return [(*d, 1, "x") for d in docs], [(*i, "x") for i in items]


@pytest.mark.parametrize("window, a_pass, stretch", [(10, 200_000, 2**16), (10, 30, 16), (4, 60, 16)])
def test_hits(spark, tables, monkeypatch, window, a_pass, stretch):
    monkeypatch.setattr(decontamination, "WINDOWS_A_PASS", a_pass)
    monkeypatch.setattr(decontamination, "STRETCH", stretch)
    docs, items = tables
    got = decontamination.contaminated_words(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), window)
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"]) for r in got.collect()) == searched(docs, items, window)


def test_empty_tables(spark, tables):
    docs, items = tables
    no_docs, no_items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    assert decontamination.contaminated_words(no_docs, spark.createDataFrame(items, ITEMS)).collect() == []
    got = decontamination.contaminated_words(spark.createDataFrame(docs, DOCS), no_items).collect()
    assert len(got) == len(docs) and not any(r.n_hit or r["items"] for r in got)


def test_plan_has_no_python(spark, tables):
    plan = decontamination._places(spark.createDataFrame(tables[0], DOCS).selectExpr("doc_id", "1L same", "array(text) words"), [3])
    assert "Python" not in plan._jdf.queryExecution().toString() and "Pandas" not in plan._jdf.queryExecution().toString()
