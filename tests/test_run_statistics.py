"""Check that computing run statistics does not materialize a full copy of the run's rows."""

from pathlib import Path

import pyarrow.parquet as pq

from meritatlas.plans.run_reports import run_statistics
from meritatlas.scratch import get_shared_folder


def test_materializes_only_cache_misses(spark, sample_dir):
    shared_dir = Path(get_shared_folder(spark))
    files_before = set(shared_dir.rglob("*.parquet"))
    stats = run_statistics(spark, sample_dir).first()
    rows_written = sum(
        pq.read_metadata(path).num_rows
        for path in set(shared_dir.rglob("*.parquet")) - files_before
    )
    assert stats.mapped + stats.failed_geocoding == stats.processed
    assert 0 < rows_written < stats.processed / 2
