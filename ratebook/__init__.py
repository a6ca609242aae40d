"""Maintain a versioned history of published procedure rates on Spark and use it to price charges.

``plans`` contains the jobs and reports, each taking a SparkSession and an input location. They
are built from ``operators`` (DataFrame transformations), ``functions`` (column expressions),
``sources`` (readers and writers), ``streaming`` (incremental jobs) and ``models``.
"""

__version__ = "0.1.0"
