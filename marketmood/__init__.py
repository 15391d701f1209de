"""marketmood: news sentiment against market returns, as Spark DataFrame jobs.

The package turns stored web pages and daily text files into per-outlet daily
sentiment scores, aligns them with daily market returns, and runs the study's
analyses (correlations, lead/lag scans, signal hit rates, line fits, clusters,
seasonal decomposition, unit-root tests and seasonal ARIMA) as distributed jobs.

Layout:
    functions/  column-expression helpers (dates, text, statistics)
    sources/    table readers and file sinks (corpus, score files, panel CSV)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that read a folder of tables and run a study step
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Python code that runs inside Spark tasks (Arrow-batched helpers, grouped model fits) is
    serialised by value, so executors need no installed copy of this package."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
