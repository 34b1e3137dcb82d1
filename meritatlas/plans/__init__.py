"""Batch jobs and reports.

Each takes ``(spark, data_dir, work_dir=None)``, reads the tables in ``data_dir`` and returns a DataFrame. Saved
outputs are written to ``work_dir`` for downstream jobs to read; see ``sources.workspace.Workspace``.
"""
