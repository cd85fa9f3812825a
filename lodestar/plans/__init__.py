"""Jobs: functions of (spark, base_dir) that read the raw tables and compose operators.

``base_dir`` is the folder holding ``<table>.parquet`` datasets.  Each job
returns a DataFrame; jobs whose work includes writing tables take an output
folder or derive a fresh one under ``spark.checkpoint.dir``.
"""
