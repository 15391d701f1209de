"""Streams that are stopped midway and started again, on rows made up for the test."""

import datetime as dt
import math

import pytest
from marketmood.streaming import common, daily_sentiment, headline_ingest

AT = lambda day, hour=0: dt.datetime(2020, 1, day, hour)
LONG = " y nada mas que decir hoy en la economia"


def land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def stop_once(monkeypatch, module, folder, batch):
    """Let the write of ``folder`` in ``batch`` fail the first time, after everything before it is stored."""
    write, left = common.write_batch, [batch]

    def failing(df, path, batch_id):
        if path.endswith(folder) and batch_id in left:
            left.remove(batch_id)
            raise RuntimeError("stopped")
        write(df, path, batch_id)

    monkeypatch.setattr(module, "write_batch", failing)


@pytest.mark.parametrize("stop_at", ["state", "corpus"])
def test_headlines(spark, tmp_path, monkeypatch, stop_at):
    source, out = str(tmp_path / "pages"), str(tmp_path / "out")
    url = lambda day, edition: f"https://archivo.s.example/ediciones/2020/01/{day:02d}/{edition}/portada.html"
    page = lambda a, b: (f'<section class="apertura"><h2>{a}</h2></section><section id="principales"><div><article></article>'
                         f"<article><h2><a>{b}</a></h2></article></div></section>")
    files = [
        [(1, url(1, "m"), AT(3), 200, page("A", "B")), (2, url(2, "m"), AT(3), 200, page("C", "D"))],
        [(3, url(1, "t"), AT(4), 200, page("B", "E")), (4, url(2, "m"), AT(4), 503, None)],
        [(5, url(1, "m"), AT(5), 200, page("F", "B")), (6, url(2, "m"), AT(5), 200, "<p>empty</p>")],
    ]
    for rows in files:
        land(spark, source, rows, headline_ingest.PAGE_SCHEMA)
    stop_once(monkeypatch, headline_ingest, stop_at, 2)
    with pytest.raises(Exception, match="stopped"):
        headline_ingest.start(spark, source, out).awaitTermination()
    assert [r.text for r in headline_ingest.read_corpus(spark, out).orderBy("date", "pos").collect()] == ["A", "B", "E", "C", "D"]
    headline_ingest.start(spark, source, out).awaitTermination()
    assert [r.text for r in headline_ingest.read_corpus(spark, out).orderBy("date", "pos").collect()] == ["F", "B", "E"]
