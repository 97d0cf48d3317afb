"""keyrail: keyed event-stream processing on Spark.

Records are rows of a *record frame* with the column names of Spark's Kafka
source: ``key, value, topic, partition, offset, timestamp``.  Every operator
is a function from DataFrame to DataFrame built from Spark's own expressions,
so the same code runs over a stored topic (batch) and, where Spark allows it,
over a live stream.  Sub-packages:

* ``functions``  - column expressions (UTF-16 length, byte codecs, JSON fields)
* ``sources``    - reading topic tables and folders, start positions, sinks
* ``operators``  - filters, maps, joins, windows, aggregates, audits, sketches
* ``plans``      - the named jobs, each a function of (spark, tables_dir)
* ``streaming``  - Structured Streaming forms of the jobs, with checkpoints
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Python UDFs built from keyrail helpers are pickled together with the
    # helpers' code, so executors need not have the package installed.
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
