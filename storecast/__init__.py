"""storecast: store-level retail analytics on Spark.

Land store and store-day extracts, model them as a star schema, check the
schema, forecast chain and per-store demand, measure promotion lift and publish
reporting tables. Every operator is a function from DataFrames to a DataFrame,
so one job covers one chain-wide series or thousands of per-store series.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value when Spark sends them to workers.

    Grouped pandas functions then run on executors that have no copy of the
    package installed; a cluster that installs it loses nothing.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
