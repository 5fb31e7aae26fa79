"""A warehouse that keeps its changes, as a database of the Spark catalog.

Each table is a view over the Parquet datasets that hold its rows.  A change writes its
rows first, with Spark's own writer and into a fresh folder, and then defines the view
anew.  So readers see the table before or after the change and nothing between, a stopped
change leaves no trace in it, and appending fifty orders writes fifty rows.  Any job can
then be run on the database instead of a folder.  One writer at a time is assumed.  A
catalog with a metastore keeps the database beyond the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfspark import model
from shelfspark.session import run_dir
from shelfspark.sources.warehouse import exists, feed_path, is_database, table_path, write_table, write_warehouse


def _rows_at(path: str, name: str) -> str:
    columns = ", ".join(model.TABLES[name].column_names)
    return f"SELECT {columns} FROM parquet.`{path.replace('`', '``')}`"


def _define(spark: SparkSession, database: str, name: str, query: str) -> None:
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")


def open_warehouse(spark: SparkSession, tables_dir: str) -> str:
    """The database for the tables of a folder; a database is returned as it is.

    The folder is only read.  Later changes belong to the database.  The sales feed comes
    along if the folder has one.
    """
    if is_database(spark, tables_dir):
        return tables_dir
    database = f"warehouse_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    for name in model.STORED_TABLES:
        _define(spark, database, name, _rows_at(table_path(tables_dir, name), name))
    if exists(spark, feed_path(tables_dir)):
        _define(spark, database, "sales_feed", f"SELECT * FROM parquet.`{feed_path(tables_dir).replace('`', '``')}`")
    return database


def new_warehouse(spark: SparkSession) -> str:
    """A database with all tables of the warehouse, the country's included, and no rows."""
    database = f"warehouse_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database}")
    for name, table in model.TABLES.items():
        columns = ", ".join(f"CAST(NULL AS {c.dtype.simpleString()}) AS {c.name}" for c in table.columns)
        _define(spark, database, name, f"SELECT {columns} WHERE false")
    return database


def replace_table(database: str, name: str, df: DataFrame) -> DataFrame:
    """Store the table's new content; returns the rows written."""
    folder = run_dir(df.sparkSession, database)
    rows = write_table(folder, name, df)
    _define(df.sparkSession, database, name, _rows_at(table_path(folder, name), name))
    return rows


def _definition(spark: SparkSession, database: str, name: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {database}.{name}").where("col_name = 'View Text'").first()["data_type"]


def replace_tables(database: str, tables: dict[str, DataFrame]) -> None:
    """Store new content for several tables, all or none.

    No view changes before all rows are written.  If one can't be defined, those defined
    before it go back to their earlier content.
    """
    if not tables:
        return
    spark = next(iter(tables.values())).sparkSession
    folder = run_dir(spark, database)
    before = {name: _definition(spark, database, name) for name in tables}
    write_warehouse(tables, folder)
    try:
        for name in tables:
            _define(spark, database, name, _rows_at(table_path(folder, name), name))
    except Exception:
        for name, query in before.items():
            _define(spark, database, name, query)
        raise


def append_rows(database: str, name: str, rows: DataFrame) -> DataFrame:
    """Store more rows of a table beside those it has; returns the rows written."""
    spark = rows.sparkSession
    before = _definition(spark, database, name)
    folder = run_dir(spark, database)
    added = write_table(folder, name, rows)
    _define(spark, database, name, f"{before} UNION ALL {_rows_at(table_path(folder, name), name)}")
    return added
