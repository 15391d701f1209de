"""Market quotes as downloaded (all strings) -> dated daily percentage changes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketmood.functions.dates import english_date

# A change is a plain decimal number once blanks and the percent sign are removed.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


class MarketRead(NamedTuple):
    returns: DataFrame
    quarantine: DataFrame


def parse_change(c):
    """' -0.35% ' -> -0.35 (percent units); 'n/a', empty or null -> null."""
    s = F.replace(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""), F.lit("%"), F.lit(""))
    return F.when(s.rlike(_DECIMAL), s.cast("double"))


def market_returns(quotes: DataFrame, symbols: Sequence[str] | None = None) -> MarketRead:
    """``(symbol, date, change)``, one row per distinct quote row with a readable date.

    Rows equal in symbol and date are full copies of each other, so distinct rows are found on
    ``(symbol, date, change_pct)`` without reading the price columns. Unreadable dates are
    quarantined; unreadable changes stay as null.
    """
    q = quotes.select("symbol", "date", "change_pct")
    if symbols is not None:
        q = q.where(F.col("symbol").isin(list(symbols)))
    q = q.dropDuplicates(["symbol", "date", "change_pct"])
    parsed = q.select(
        "symbol", F.col("date").alias("raw_date"), "change_pct",
        english_date("date").alias("date"), parse_change("change_pct").alias("change"),
    )
    returns = parsed.where(F.col("date").isNotNull()).select("symbol", "date", "change")
    quarantine = parsed.where(F.col("date").isNull()).select(
        "symbol", "raw_date", "change_pct", F.lit("date is not 'MMM d, yyyy'").alias("reason")
    )
    return MarketRead(returns, quarantine)
