"""Writers that pick the number of output files from the row count and always write.

Small outputs go to a fixed small number of files; large outputs get at least ``large_files`` files and
about ``rows_per_file`` rows per file, so file sizes stay bounded as the data grows. A write replaces any
earlier output at the path, and an empty result still leaves a readable folder with the schema.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame

SMALL_ROWS = 100_000
ROWS_PER_FILE = 1_000_000

# CSV options that keep text exactly as stored: no trimming of leading or trailing white space, and
# wall-clock timestamps written to the microsecond.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def output_file_count(
    rows: int, small_files: int, large_files: int, small_rows: int = SMALL_ROWS, rows_per_file: int = ROWS_PER_FILE
) -> int:
    """Files for an output of ``rows`` rows: ``small_files`` up to ``small_rows`` rows, otherwise
    ``max(large_files, ceil(rows / rows_per_file))``."""
    if rows <= small_rows:
        return small_files
    return max(large_files, math.ceil(rows / rows_per_file))


def _write(
    df: DataFrame,
    path: str,
    fmt: str,
    small_files: int,
    large_files: int,
    files: int | None,
    sort_by: Sequence[str] | None,
    options: dict[str, str] | None = None,
) -> int:
    """Write ``df`` and return the number of files it was cut into.

    When the file count depends on the row count, ``df`` is persisted so the count and the write share one
    evaluation; the cache is recomputed from lineage if an executor is lost."""
    cached = files is None
    if cached:
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        files = output_file_count(df.count(), small_files, large_files)
    try:
        if sort_by:
            shaped = df.repartitionByRange(files, *sort_by).sortWithinPartitions(*sort_by)
        else:
            shaped = df.repartition(files)
        shaped.write.mode("overwrite").format(fmt).options(**(options or {})).save(path)
    finally:
        if cached:
            df.unpersist()
    return files


def write_parquet(df: DataFrame, path: str, files: int | None = None, small_files: int = 2, large_files: int = 5) -> int:
    """Overwrite ``path`` with ``df`` as Parquet: 2 files up to 100,000 rows, at least 5 above."""
    return _write(df, path, "parquet", small_files, large_files, files, None)


def write_csv(
    df: DataFrame,
    path: str,
    files: int | None = None,
    sort_by: Sequence[str] | None = None,
    small_files: int = 1,
    large_files: int = 3,
) -> int:
    """Overwrite ``path`` with ``df`` as header CSV: 1 file up to 100,000 rows, at least 3 above.

    With ``sort_by`` the rows are range-partitioned and sorted within each file, so reading the files in
    name order yields globally sorted rows without funnelling them through one task."""
    return _write(df, path, "csv", small_files, large_files, files, sort_by, CSV_OPTIONS)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as exactly one header CSV file; meant for small samples."""
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
