"""castlens: process-quality analytics for die-casting shot tables on Spark.

Each operator takes and returns a DataFrame; column names are parameters and
the casting schema in :mod:`castlens.schema` is the default preset.
"""

__version__ = "0.1.0"
