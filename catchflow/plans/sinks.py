"""Writing stage tables.

Year-partitioned tables are the unit of re-processing: a rerun for some years
replaces exactly those year folders (dynamic partition overwrite) and leaves
the others alone.  Spark's commit protocol stages task output and publishes a
partition only when the job commits, so a job stopped part-way and restarted
leaves neither half-written nor doubled years behind.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Files a task may hold open, so that it can write rows of several years as they come.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
MOST_OPEN_FILES = 64
# Bytes of a file that a task holds in memory; small, as it may write all years at once.
ROW_GROUP = 16 << 20
# Rows split over zones repeat long runs of zones and shares, of which this codec leaves far less than the default one.
CODEC = "zstd"


def _write_partitioned(df: DataFrame, path: str, **options: str) -> None:
    """Write ``df`` by year without sorting it by year first, which would put every row on disk once more.

    Spark takes the number of open files from the session only, so it is set
    there unless the session has one of its own.
    """
    conf = df.sparkSession.conf
    if int(conf.get(OPEN_FILES, "0")) == 0:
        conf.set(OPEN_FILES, str(MOST_OPEN_FILES))
    layout = {"parquet.block.size": str(ROW_GROUP), "compression": CODEC}
    df.write.mode("overwrite").options(**layout, **options).partitionBy("year").parquet(path)


def write_by_year(df: DataFrame, path: str, years: Iterable[int] | None = None, gathered: bool = False) -> None:
    """Store ``df`` partitioned by ``year``.

    With ``years`` only those years are written and only their folders are
    replaced, by an empty table where a year has no rows any more; without,
    the whole table is replaced.  Rows are first brought together by year, so
    the number of files follows the size of the data, and large years are
    split; ``gathered`` tells that this has been done before, or that the rows
    are too many to be moved.
    """
    together = df if gathered else df.hint("rebalance", "year")
    if years is None:
        _write_partitioned(together, path)
        return
    years, seen = list(years), Observation()
    counts = [F.count_if(F.col("year") == y).alias(str(y)) for y in years]
    rows = together.filter(F.col("year").isin(years)).observe(seen, F.count("*").alias("all"), *counts)
    _write_partitioned(rows, path, partitionOverwriteMode="dynamic")
    for year in years:
        if not seen.get[str(year)]:
            df.drop("year").limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/year={year}")


def write_table(df: DataFrame, path: str) -> None:
    """Store ``df`` as one unpartitioned table, replacing any earlier version."""
    df.write.mode("overwrite").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table back with its declared schema and column order."""
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def run_concurrently(steps: Iterable[Callable[[], None]], workers: int = 4) -> None:
    """Run independent write steps as concurrent Spark jobs.

    Small report jobs leave most task slots idle while they are scheduled and
    committed; submitting a few at once from separate threads keeps the
    executors busy.  The first failure is raised after all steps finish.
    """
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = [pool.submit(step) for step in steps]
    for future in futures:
        future.result()


def write_tables(tables: dict[str, DataFrame], root: str, workers: int = 4) -> dict[str, str]:
    """Store independent tables as ``root/<name>``, several at a time; returns their paths."""
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    run_concurrently([lambda df=df, path=paths[name]: write_table(df, path) for name, df in tables.items()],
                     workers)
    return paths
