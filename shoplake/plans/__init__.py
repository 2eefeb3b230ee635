"""Batch jobs. Each job has a DataFrame-level function and a ``run_*`` entry
point taking ``(spark, data_dir)`` that reads the shop tables from
``data_dir`` and returns the job's result."""
