"""Multi-investor portfolio analytics on Apache Spark.

* :mod:`holdbook.functions`: column expressions.
* :mod:`holdbook.sources`: landing files and warehouse tables.
* :mod:`holdbook.operators`: DataFrame transformations.
* :mod:`holdbook.plans`: end-to-end batch jobs and reports.
* :mod:`holdbook.streaming`: streaming jobs that update tables incrementally.
"""

__version__ = "0.2.0"
