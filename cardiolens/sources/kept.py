"""Results that outlast a run, found again by what they derive from.

A place is a folder under the cluster's shared checkpoint folder whose name is a hash of the input's state
and of the settings. Whoever needs a result looks there first. Changed input or settings lead to another
place, so nothing stale is read. Each run writes its own folder within the place, and only finished ones
count: two runs at once do not disturb each other, and a broken one leaves nothing that is read.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens import __version__
from cardiolens.sources.tables import shared_base


def input_state(df: DataFrame) -> str:
    """A text that changes when a file is added to a table's files, removed from them or written anew."""
    files = df.inputFiles()
    if not files:
        raise ValueError("only a table read from files has a state to go by")
    listed = df.sparkSession.read.format("binaryFile").load(files)
    row = listed.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return f"{df.schema.simpleString()} {row[0]} {row[1]}"


def content_state(df: DataFrame) -> str:
    """A text that changes with the rows of a table, but not with their order."""
    row = df.agg(F.count("*"), F.bit_xor(F.xxhash64(*df.columns)), F.bit_xor(F.xxhash64(F.lit(1), *df.columns))).first()
    return " ".join(map(str, row))


def place(spark: SparkSession, purpose: str, *derives_from: object) -> str:
    """The folder of a result that is a function of ``derives_from`` alone (values with a stable ``repr``)."""
    name = hashlib.sha256(repr((__version__, derives_from)).encode()).hexdigest()[:24]
    return os.path.join(shared_base(spark), f"kept-{purpose}-{name}")


def _files(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def finished(spark: SparkSession, where: str, last: str = ".") -> str | None:
    """The folder of a finished run in a place; ``last`` names what a run writes last."""
    system, pattern = _files(spark, os.path.join(where, os.path.normpath(f"*/{last}/_SUCCESS")))
    found = sorted(str(status.getPath()) for status in system.globStatus(pattern) or [])
    return found[0].removesuffix("/_SUCCESS").removesuffix(f"/{last}") if found else None


def new_run(where: str) -> str:
    return os.path.join(where, uuid.uuid4().hex[:12])


def kept_table(spark: SparkSession, where: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table of a place, built and written if no run has finished it."""
    path = finished(spark, where)
    if path is None:
        path = new_run(where)
        build().write.parquet(path)
    return spark.read.parquet(path)


def add_note(spark: SparkSession, where: str, line: str) -> None:
    """Put one line of text into a place, as a file of its own that appears once it is complete."""
    name = uuid.uuid4().hex
    system, hidden = _files(spark, os.path.join(where, f"_{name}"))
    out = system.create(hidden)
    out.write(bytearray(line.encode()))
    out.close()
    system.rename(hidden, _files(spark, os.path.join(where, name))[1])


def read_notes(spark: SparkSession, where: str) -> list[str]:
    """All lines that runs have put into a place."""
    system, folder = _files(spark, where)
    return [r.value for r in spark.read.text(where).collect()] if system.exists(folder) else []
