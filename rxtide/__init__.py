"""Demand analytics for a pharmacy network, built on Spark.

``plans`` contains the runnable jobs. They read tables through ``sources`` and compose ``operators`` (DataFrame
transformations), ``functions`` (column expressions), ``models`` and ``streaming``.
"""

__version__ = "0.1.0"
