"""Tables that a job replaces as a whole: readers see all of the old or all of the new version.

Each version lies in a folder of its own. One small file names it and appears whole or not at all,
after everything is stored. A run that stops before leaves the previous version in force. Earlier
folders stay for readers who are still at work on them, until an operator removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def latest(spark: SparkSession, target: str, about: str) -> DataFrame:
    """``number, folder`` and the columns ``about`` of the version in force; no rows before the first."""
    schema = f"number bigint, folder string, {about}"
    try:
        versions = spark.read.schema(schema).json(f"{target}/published")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    version = F.struct("number", "folder")
    return versions.where(version == versions.agg(F.max(version)).scalar())


def new_folder() -> str:
    return f"version-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, target: str, folder: str, rows: list[tuple], about: str) -> None:
    """Put a stored folder in force; ``rows`` hold the columns ``about``."""
    last = latest(spark, target, about).agg(F.max("number")).first()[0] or 0
    frame = spark.createDataFrame([(last + 1, folder, *row) for row in rows], f"number bigint, folder string, {about}")
    frame.coalesce(1).write.mode("append").json(f"{target}/published")
