"""Quote files as users download them: one folder ``symbol=<instrument>`` of CSV files per instrument."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketmood.operators.sizing import broadcast_if_small

#: Columns of the quotes table by their names in the downloads.
NAMES = {"Date": "date", "Price": "price", "Open": "open", "High": "high", "Low": "low", "Vol.": "vol", "Change %": "change_pct"}
REQUIRED = ("Date", "Change %")
FORMAT = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


class MissingColumn(ValueError):
    pass


def read_quote_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw quotes ``(symbol, date, price, open, high, low, vol, change_pct)``, all of them text.

    Every file's own header tells where its columns are, so files may order them differently, lack some (null) or
    have more (ignored). Fields keep their blanks, quotes and commas; empty ones are null. A file without ``Date`` or
    ``Change %`` fails. A field can't hold a line break."""
    file, start = F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    lines = spark.read.text(path).select("value", file, start, F.monotonically_increasing_id().alias("at"))
    first = lines.where("start = 0").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    width = first.agg(F.max(F.size(F.split("header", ",")))).first()[0] or 1
    fields = [f"field{i}" for i in range(width)]
    schema = ", ".join(f"{f} string" for f in fields)
    split = first.select("file", F.from_csv("header", schema, FORMAT).alias("own")).select("file", F.array(*[f"own.{f}" for f in fields]).alias("header"))
    names = split.withColumn("names", F.transform("header", lambda n: F.trim(F.regexp_replace(n, "^\ufeff", ""))))
    for name in REQUIRED:
        lacking = names.where(~F.coalesce(F.array_contains("names", name), F.lit(False))).select("file").first()
        if lacking:
            raise MissingColumn(f"{lacking.file} has no column {name!r}")
    rows = spark.read.schema(f"{schema}, symbol string").options(**FORMAT).csv(path).select("symbol", F.array(*fields).alias("row"), file)
    data = rows.join(broadcast_if_small(names), "file").where(~F.col("row").eqNullSafe(F.col("header")))
    value = lambda name: F.get("row", F.array_position("names", name).cast("int") - 1)
    return data.select("symbol", *[F.when(value(name) != "", value(name)).alias(column) for name, column in NAMES.items()])
