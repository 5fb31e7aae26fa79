"""Reading and writing the warehouse tables and the flat sales feed with declared schemas.

A warehouse is either a folder with one Parquet dataset per table, or a database of the
Spark catalog with one view per table (``sources/catalog.py``).  Every job takes either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfspark import model


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def is_database(spark: SparkSession, tables_dir: str) -> bool:
    """Whether ``tables_dir`` names a database of the catalog instead of a folder."""
    return tables_dir.isidentifier() and spark.catalog.databaseExists(tables_dir)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored warehouse table, under its declared schema (never inferred)."""
    if is_database(spark, tables_dir):
        return spark.table(f"{tables_dir}.{name}")
    return spark.read.schema(model.TABLES[name].schema).parquet(table_path(tables_dir, name))


def seed_country(spark: SparkSession) -> DataFrame:
    """The country table: the warehouse's single seeded country, id 1."""
    # A VALUES relation carries its size, so joins against it are broadcast.
    return spark.sql(
        "SELECT * FROM VALUES (CAST(1 AS BIGINT), :name) AS country(country_id, country_name)",
        args={"name": model.SEED_COUNTRY})


def read_warehouse(spark: SparkSession, tables_dir: str,
                   names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Mapping of table name to DataFrame; a warehouse that stores no country has the seeded one."""
    wanted = names or model.STORED_TABLES + ("wh_country",)
    wh = {}
    for name in wanted:
        stored = name != "wh_country" or (is_database(spark, tables_dir) and spark.catalog.tableExists(f"{tables_dir}.{name}"))
        wh[name] = read_table(spark, tables_dir, name) if stored else seed_country(spark)
    return wh


def write_table(folder: str, name: str, df: DataFrame) -> DataFrame:
    """Write one table into a folder that has none of that name yet, and read it back."""
    df.write.parquet(table_path(folder, name))
    return df.sparkSession.read.schema(df.schema).parquet(table_path(folder, name))


def write_warehouse(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write all tables of a new warehouse; hand the fresh folder on only once this returns."""
    return {name: write_table(folder, name, df) for name, df in tables.items()}


def exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path of any file system that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a dataset was written to its end, by the marker that Spark leaves there."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The flat sales feed as delivered, under its declared schema."""
    return spark.read.schema(model.FEED_SCHEMA).parquet(path)


def feed_path(tables_dir: str) -> str:
    return table_path(tables_dir, "sales_feed")
