"""Job entry points.

Every public function in this package takes a SparkSession and a ``source`` and returns a DataFrame. ``source`` is the
directory containing the input tables, or the path to the job's only input table. Jobs that write output take an
``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
