"""The panel as headerless CSV: ``yyyyMMdd,origin,weight,change`` with empty fields for nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PANEL_CSV_SCHEMA = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("origin", T.StringType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("change", T.DoubleType()),
])


def write_panel_csv(panel: DataFrame, path: str) -> None:
    """Replace the folder ``path`` with the panel as headerless CSV (nulls as empty fields)."""
    out = panel.select(F.date_format("date", "yyyyMMdd").alias("date"), "origin", "weight", "change")
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(header=False, **keep).csv(path)


class MalformedPanelFile(ValueError):
    pass


def read_panel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a panel CSV back by position as ``(date, origin, weight, change)``.

    Every line must have exactly four fields; this is checked on the raw lines, because the
    CSV reader's strict mode only sees the columns a query needs and misses short rows once
    columns are pruned.
    """
    text = spark.read.text(path)
    unquoted = F.regexp_replace("value", r'"([^"]|"")*"', "")
    bad = text.where(F.size(F.split(unquoted, ",")) != 4).limit(1).collect()
    if bad:
        raise MalformedPanelFile(f"panel line without four fields: {bad[0][0]!r}")
    raw = spark.read.schema(PANEL_CSV_SCHEMA).option("header", False).option("mode", "FAILFAST").csv(path)
    return raw.select(
        F.to_date("date", "yyyyMMdd").alias("date"), "origin", "weight", "change"
    )
