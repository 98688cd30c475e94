"""kestrel: clickstream, log, stream, versioned-record, feed and search jobs on Spark.

Every job is a plain function: DataFrames (or paths) in, a DataFrame out.
Parsing is kept apart from analysis and both apart from I/O, so the same
transforms serve batch tables and Structured Streaming queries.
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Pickle this package's functions by value, so Python workers need no install.

    Pandas UDFs and ``mapInPandas`` helpers defined here then travel with the
    task; on clusters that install the package (``--py-files`` or an image)
    this changes nothing.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_with_closures()
