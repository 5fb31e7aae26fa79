"""Reading the feed as delivered CSV files.

Files carry a header line of the eight business columns.  A field holding a
comma, a double quote, a line break or edge white space is quoted with inner
quotes doubled; NULL is an empty unquoted field and an empty string a quoted
empty field.  Records may span lines inside quotes, so files are parsed whole
(``multiLine``); a record that does not fit the declared types goes to a
quarantine with its raw text instead of being silently turned into NULLs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfspark import model

CORRUPT = "_corrupt_record"
# Quoted empty fields are read as this mark and turned back into "" afterwards,
# because Spark otherwise reads them as NULL, like unquoted empty fields.
EMPTY_MARK = "\u0000"


@dataclass
class CsvFeed:
    records: DataFrame
    quarantine: DataFrame


def delivery_path(file_path: str = "_metadata.file_path"):
    """The delivery name of a file: its path from the ``inbound/`` folder on."""
    p = F.col(file_path)
    name = F.regexp_extract(p, r"(inbound/.*)\z", 1)
    return F.when(name != "", name).otherwise(F.regexp_extract(p, r"([^/]*)\z", 1))


def read_feed_csv(spark: SparkSession, path: str, out_dir: str) -> CsvFeed:
    """Parse the files once into ``out_dir`` and split records from malformed ones.

    The parsed rows, malformed ones with their raw text, are written in one
    pass; records and quarantine are then read from that written table.
    """
    schema = T.StructType(model.FEED_BUSINESS_SCHEMA.fields + [T.StructField(CORRUPT, T.StringType())])
    raw = (spark.read.schema(schema)
                .option("header", True)
                .option("multiLine", True)
                .option("quote", '"')
                .option("escape", '"')
                .option("mode", "PERMISSIVE")
                .option("columnNameOfCorruptRecord", CORRUPT)
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .option("recursiveFileLookup", True)
                .option("emptyValue", EMPTY_MARK)
                .csv(path)
                .withColumn("feed_file", delivery_path()))
    raw.write.mode("errorifexists").parquet(out_dir)
    parsed = spark.read.schema(raw.schema).parquet(out_dir)
    text = set(model.FEED_TEXT_COLUMNS)
    records = parsed.filter(F.col(CORRUPT).isNull()).select(
        "feed_file", *[F.when(F.col(c) == EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c) if c in text
                       else F.col(c) for c in model.FEED_BUSINESS_COLUMNS])
    quarantine = parsed.filter(F.col(CORRUPT).isNotNull()).select("feed_file", F.col(CORRUPT).alias("raw_record"))
    return CsvFeed(records, quarantine)
