"""tallyloom: batch and streaming analytics jobs written as Spark DataFrame plans.

The package is organised by layer:

* ``functions``  – column expressions (tokenising, call-line parsing, masks, ciphers).
* ``sources``    – readers for the plain-text formats the data arrives in, and text writers.
* ``operators``  – DataFrame -> DataFrame operators, composable with ``DataFrame.transform``.
* ``plans``      – complete queries over a folder of tables, each ``(spark, folder) -> DataFrame``.
* ``streaming``  – Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
