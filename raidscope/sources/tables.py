"""Reading the collected tables (Parquet) by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from raidscope import schemas

# Column subsets each table is read with; Parquet scans then read only these.
_COLUMNS = {
    "log_lines": [f.name for f in schemas.LINES.fields],
    "log_files": [f.name for f in schemas.FILES.fields],
    "log_dirs": [f.name for f in schemas.DIRS.fields],
    "ingest_ledger": schemas.LEDGER_COLUMNS,
    "map_aliases": ["map_raw", "map_name"],
    "country_codes": ["country_code", "country_name"],
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A collected table, e.g. ``log_lines``, from ``<base_dir>/<name>.parquet``."""
    df = spark.read.parquet(table_path(base_dir, name))
    cols = _COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Named access to the collected tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
