"""tripflow: taxi-trip typing, profiling, features, duration models and streams on PySpark.

Packages:

* ``tripflow.functions``: column expressions (text typing, calendar parts and
  slots, S2 cell tokens and distances).
* ``tripflow.operators``: saveable table stages (MLlib ``Transformer``s).
* ``tripflow.sources``: readers and sinks.
* ``tripflow.plans``: batch jobs, each a function of ``(spark, tables_dir)``,
  and stage composition (``chain``, ``Branch``).
* ``tripflow.streaming``: Structured Streaming jobs with checkpoints.

Run a job from the command line with ``python -m tripflow JOB TABLES_DIR``.
"""
