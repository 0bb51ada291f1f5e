"""tickfold: threshold trading strategies over trade ticks, on Spark.

Raw trade archives, headerless tick files and JSON tick messages become typed
tick tables; ticks are conflated to one price per ticker per interval; every
account's buy-on-a-fall, sell-on-a-rise rule is folded over them, as a batch
backtest or continuously with Structured Streaming.  Account provisioning and
the dashboard queries (snapshot, history, metric series) are DataFrame jobs too.

Modules:

- ``functions``  Column expressions: money, packed times, prices, JSON ticks.
- ``sources``    Readers and writers for tables, tick files, archives, messages.
- ``operators``  DataFrame -> DataFrame jobs: ticks, the strategy step, the
                 backtest fold, accounts, reports and load profiles.
- ``plans``      Multi-step jobs that write tables safely (snapshots, resumable
                 day-by-day backtests, partition overwrites).
- ``streaming``  Structured Streaming jobs over the tick topic.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so Python workers need no install.

    Pandas UDFs defined here reference module-level helpers; with this, a
    cluster runs them whether or not the package is on the workers' path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
