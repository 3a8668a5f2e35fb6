"""Shared constants, the warehouse calendar and the shared work location."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

# The single customer id that stands for every unidentified (walk-in) buyer.
WALK_IN_CUSTOMER_ID = 99999999999

# Product types of the warehouse, keyed by type id, and the source categories
# each type covers.  Category 5 (discs) is an appliance category by design.
PRODUCT_TYPE_NAMES = {1: "Alimento", 2: "Eletrodoméstico", 3: "Vestuário"}
CATEGORY_GROUPS = {1: (1, 2), 2: (3, 4, 5), 3: (6, 7, 8)}


@dataclass(frozen=True)
class Calendar:
    """Inclusive day range covered by the date dimension."""

    start: dt.date = dt.date(2023, 1, 1)
    end: dt.date = dt.date(2024, 12, 31)

    def __post_init__(self):
        if self.start > self.end:
            raise ValueError(f"calendar start {self.start} is after its end {self.end}")

    @property
    def days(self) -> int:
        return (self.end - self.start).days + 1


DEFAULT_CALENDAR = Calendar()


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate and published tables.

    Uses the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory).  Only a local-mode session without one gets a fresh temporary
    folder, which is also registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="tallyhouse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_made: set[str] = set()


def new_location(spark: SparkSession, *parts: str) -> str:
    """A fresh, unique folder under the shared work root."""
    path = "/".join([work_root(spark), "tallyhouse", *parts, uuid.uuid4().hex])
    _made.add(path)
    return path


def remove_location(spark: SparkSession, path: str) -> None:
    """Deletes a folder that `new_location` named in this process, once nothing reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this run")
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
    _made.discard(path)


@contextmanager
def temporary_locations(spark: SparkSession) -> Iterator[None]:
    """Deletes, on leaving, the folders that `new_location` named inside.

    Write what is needed later to a location named before.  Other threads must
    not name locations meanwhile.
    """
    before = set(_made)
    try:
        yield
    finally:
        for path in _made - before:
            remove_location(spark, path)


def stable_location(spark: SparkSession, *parts: str) -> str:
    """A fixed folder under the shared work root, reused across runs."""
    return "/".join([work_root(spark), "tallyhouse", *parts])


def source_tag(location: str) -> str:
    """Short, stable folder-safe name for a source location."""
    import hashlib

    key = location if "://" in location else os.path.abspath(location)
    return hashlib.sha1(key.encode()).hexdigest()[:12]
