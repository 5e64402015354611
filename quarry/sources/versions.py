"""Standing folders for jobs that replace their tables as a whole.

A job's tables lie in one of two folders that take turns. A run writes into the
spare one and notes it as current when everything is written, so a run that
breaks off leaves the old tables readable, and runs never pile up copies. Tables
that one run returned stay readable until the second run after it begins.
"""

from __future__ import annotations

import hashlib
import inspect
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import work_root
from quarry.sources.files import existing_paths


def standing_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps its tables for the data set ``root``."""
    return f"{work_root(spark)}/quarry/{job}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


def _last_run(spark: SparkSession, home: str) -> int:
    notes = existing_paths(spark, [f"{home}/current"])
    return (spark.read.schema("run bigint").parquet(*notes).agg(F.max("run")).first()[0] if notes else None) or 0


def current_folder(spark: SparkSession, home: str) -> str | None:
    """Where the tables below ``home`` lie now; None before the first complete run."""
    run = _last_run(spark, home)
    return f"{home}/{run % 2}" if run else None


@contextmanager
def new_version(spark: SparkSession, home: str) -> Iterator[str]:
    """A folder below ``home`` to write all tables to; it becomes the current one unless an error leaves the block."""
    run = _last_run(spark, home) + 1
    yield f"{home}/{run % 2}"
    spark.range(run, run + 1).withColumnRenamed("id", "run").coalesce(1).write.mode("append").parquet(f"{home}/current")


def keeps_one_copy(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Give ``job(spark, root, ..., out=None)`` a standing folder for runs without ``out``."""
    signature = inspect.signature(job)

    @wraps(job)
    def run(*args, **options) -> DataFrame:
        call = signature.bind(*args, **options)
        if call.arguments.get("out"):
            return job(*args, **options)
        spark = call.arguments["spark"]
        with new_version(spark, standing_folder(spark, job.__name__, call.arguments["root"])) as folder:
            call.arguments["out"] = folder
            return job(*call.args, **call.kwargs)

    return run
