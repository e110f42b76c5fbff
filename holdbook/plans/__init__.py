"""End-to-end jobs and reports. Each takes a SparkSession and a directory and returns a DataFrame.

``data_dir`` is read-only and holds landed input, stored tables or both. Jobs that write also
take a ``warehouse_dir``. Tables missing from the warehouse are initialized from ``data_dir``.
If no warehouse is given, the job does a dry run that writes to a new scratch directory.
"""
