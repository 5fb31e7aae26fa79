"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from shelfspark.session import shared_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` stored in the shared folder and read back, so that a lost executor costs no recomputation."""
    path = new_folder(df, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(df: DataFrame, name: str) -> str:
    return f"{shared_dir(df.sparkSession)}/shelfspark/{name}/{uuid.uuid4().hex}"
