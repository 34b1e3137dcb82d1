"""Streaming jobs that update tables incrementally as input arrives.

Each takes ``(spark, data_dir, work_dir=None, pace=Pace())`` and returns its stored table once the stream
ends. When restarted with the same work directory, it resumes with the unprocessed files. No job uses a watermark, so
late rows are never dropped.
"""
