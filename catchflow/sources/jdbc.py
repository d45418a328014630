"""Tables held in a relational database, read over JDBC.

Large tables are read in parallel: each executor fetches one range of the
surrogate key, which is then dropped.  Code sets are computed by the database
itself (``SELECT DISTINCT`` in a pushed-down query) so that only the distinct
values cross the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Trade roles and the column of the trade estimates table that holds each.
TRADE_ROLE_COLUMNS = {
    "exporter": "exporter_iso3c",
    "importer": "importer_iso3c",
    "source": "source_country_iso3c",
}


def read_db_table(spark: SparkSession, url: str, table: str, lower: int, upper: int,
                  partitions: int, properties: dict[str, str] | None = None,
                  key: str = "record_id") -> DataFrame:
    """A whole table without its surrogate key, fetched in ``partitions`` key ranges."""
    df = spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper,
                         numPartitions=partitions, properties=properties or {})
    return df.drop(key)


def read_db_distinct(spark: SparkSession, url: str, table: str, column: str,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Distinct values of one column, computed in the database, as ``iso3c``."""
    query = f"SELECT DISTINCT {column} AS iso3c FROM {table}"
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def read_db_trade_codes(spark: SparkSession, url: str, table: str,
                        properties: dict[str, str] | None = None) -> DataFrame:
    """Distinct codes of every trade role, one database query per role."""
    parts = [
        read_db_distinct(spark, url, table, column, properties)
        for column in TRADE_ROLE_COLUMNS.values()
    ]
    codes = parts[0]
    for part in parts[1:]:
        codes = codes.unionByName(part)
    return codes.distinct()
