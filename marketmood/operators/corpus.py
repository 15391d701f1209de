"""The daily text corpus: dated lines read from stored files, cleaning and checkpoint selection.

A stored line row carries its file path (``origin/yyyyMMdd.txt`` or ``origin/section/yyyyMMdd.txt``),
its 1-based line number and the capture time of the file. The corpus keys every line by
``(origin, date, pos)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketmood.functions.dates import date_from_digits, file_name, first_segment
from marketmood.functions.text import keep_line
from marketmood.operators.numbering import number_within_groups

# Lines of one file are numbered in blocks of this many line numbers (see numbering.py).
LINE_BLOCK = 1024

# Boilerplate markers that disqualify a line: the byline prefix, the show/hide widget label
# and the upper-case masthead of one outlet.
BLOCKED_MARKERS = ("Redacción:", "mostrar/ocultar", "EXPANSIÓN")

CORPUS_COLUMNS = ["origin", "date", "pos", "text"]


class CorpusRead(NamedTuple):
    lines: DataFrame
    quarantine: DataFrame


def dated_lines(raw: DataFrame) -> DataFrame:
    """Add origin, file name and date (null when the file name holds no valid date)."""
    return raw.select(
        "line_id", "path", "line_no", "text", "captured_at",
        first_segment("path").alias("origin"),
        date_from_digits(file_name("path")).alias("date"),
    )


def read_corpus(raw: DataFrame) -> CorpusRead:
    """Stored line rows -> corpus lines ``(origin, date, pos, text)`` plus quarantined rows.

    The first path segment is the origin; the file name's digits give the date, and rows whose
    name yields no real yyyyMMdd date are quarantined with a reason. A path captured more than
    once keeps only the rows of its latest capture, as an overwritten file would. ``pos``
    numbers the lines of each origin and day from 1, ordered by path then line number.
    """
    rows = dated_lines(raw)
    quarantine = rows.where(F.col("date").isNull()).select(
        "line_id", "path", "line_no", "captured_at",
        F.lit("file name gives no valid yyyyMMdd date").alias("reason"),
    )
    valid = rows.where(F.col("date").isNotNull()).withColumn(
        "__blk", F.floor(F.col("line_no") / LINE_BLOCK)
    )
    # Block table per capture: one small row per (file, capture, block of line numbers).
    keys = ["origin", "date", "path", "captured_at", "__blk"]
    blocks = valid.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    latest = Window.partitionBy("path")
    blocks = (
        blocks.withColumn("__last", F.max("captured_at").over(latest))
        .where(F.col("captured_at") == F.col("__last"))
        .drop("__last")
    )
    before = Window.partitionBy("origin", "date").orderBy("path", "__blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = blocks.select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    inside = Window.partitionBy(*keys).orderBy("line_no", "line_id")
    lines = (
        valid.join(offsets, keys, "inner")
        .select(
            "origin", "date",
            (F.col("__offset") + F.row_number().over(inside)).cast("int").alias("pos"),
            "text",
        )
    )
    return CorpusRead(lines, quarantine)


def captured_lines(raw: DataFrame) -> DataFrame:
    """Dated lines of every capture, ``(origin, date, path, captured_at, pos, text)``, with the row's
    id as ``pos``.

    For jobs that don't need a line's place in its day: nothing is numbered, so no text is
    shuffled. ``latest_captures`` then drops what a later capture replaced."""
    return dated_lines(raw).where(F.col("date").isNotNull()).select(
        "origin", "date", "path", "captured_at", F.col("line_id").alias("pos"), "text"
    )


def latest_captures(rows: DataFrame, raw: DataFrame, add_day: bool = False) -> DataFrame:
    """Those ``rows`` whose ``path`` has no later capture among the stored lines ``raw``.

    With ``add_day``, ``rows`` come without origin and date and get those of their file, which are read from the path once
    a file instead of being carried along with every line."""
    latest = raw.groupBy("path").agg(F.max("captured_at").alias("captured_at"))
    if not add_day:
        return rows.join(latest, ["path", "captured_at"], "left_semi")
    lineless = latest.select("*", *[F.lit(None).alias(c) for c in ("line_id", "line_no", "text")])
    return rows.join(captured_lines(lineless).drop("pos", "text"), ["path", "captured_at"])


def clean_lines(
    lines: DataFrame, longer_than: int = 30, blocked: Sequence[str] = BLOCKED_MARKERS, mark: bool = False
) -> DataFrame:
    """Keep lines longer than ``longer_than`` code points holding none of ``blocked``
    (case-sensitive, on the stored code points), then lower-case them; ``pos`` is kept.

    With ``mark``, the column ``kept`` tells them from the others, which stay as rows without ``pos`` and text."""
    keep = keep_line("text", longer_than, blocked)
    if not mark:
        return lines.where(keep).withColumn("text", F.lower("text"))
    return lines.withColumn("kept", F.coalesce(keep, F.lit(False))).withColumns({
        "pos": F.when(F.col("kept"), F.col("pos")), "text": F.when(F.col("kept"), F.lower("text"))})


def renumber(lines: DataFrame) -> DataFrame:
    """Renumber ``pos`` from 1 within each origin and day, keeping the current order."""
    return number_within_groups(
        lines.withColumnRenamed("pos", "__old"),
        ["origin", "date"],
        [F.floor(F.col("__old") / LINE_BLOCK)],
        ["__old"],
    ).drop("__old").select(*CORPUS_COLUMNS)


def since_checkpoint(lines: DataFrame, checkpoint: dt.date | str = "2019-07-03") -> DataFrame:
    """Lines dated strictly after the checkpoint day; capture time plays no part."""
    return lines.where(F.col("date") > F.lit(str(checkpoint)).cast("date"))
