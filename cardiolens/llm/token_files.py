"""Document lengths from flat token files that have no index, only a separator after each document.

Files of any size are spread over tasks. Spark's text reader deals out byte ranges of a file, cut behind a
byte of the separator, and leaves the bytes as they are. Tasks do not know where in the file their blocks
begin, nor how ids are aligned in them, so they note the separator's bytes at every alignment. A prefix scan
over short block summaries then tells each block's place, which of its finds are ids, and where the document
began that it finds open.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolens.llm.scan import text_bytes
from cardiolens.sources.tables import materialise

BLOCK_BYTES = 8 << 20
BLOCK = ["file", "range", "block"]


def document_tokens(spark: SparkSession, path: str, end_id: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents of all token files under ``path``: file, document (from 0), start and n_tokens.

    Files hold little-endian unsigned ids of ``width`` bytes, with ``end_id`` after each document, which
    counts for none. A last document without it counts as well. Two separators in a row enclose an empty
    document, and an empty file has none. A file of a broken length is an error. Files may have any size;
    a single document must be under 2 GB.
    """
    mark = end_id.to_bytes(width, "little")
    blocks = materialise(_search(spark, path, mark, block_bytes), "token-blocks")

    order = Window.partitionBy("file").orderBy("range", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # The separator may begin in earlier blocks, of which each has a byte at least.
    edge = F.array_join(F.collect_list("tail").over(order.rowsBetween(-width, -1)), "")
    placed = blocks.drop("ends").withColumns({"begin": F.coalesce(F.sum("bytes").over(before), F.lit(0)), "edge": edge,
                                              "final": F.lead("bytes").over(order).isNull()})
    placed = placed.withColumn("shift", F.pmod(-F.col("begin"), F.lit(width)).cast("int"))
    split = F.concat(F.right("edge", 2 * (F.lit(width) - F.col("shift"))), F.left("head", 2 * F.col("shift"))) == F.lit(mark.hex().upper())
    placed = placed.withColumn("split", (F.col("shift") > 0) & split)
    last = F.greatest(F.get("last", "shift"), F.when(F.col("split"), F.col("shift")))
    summed = placed.withColumns({"found": F.get("found", "shift") + F.col("split").cast("int"),
                                 "last": (F.col("begin") + last) / F.lit(width) - 1})
    scanned = summed.select(*BLOCK, "size", "begin", "shift", "split", "final",
                            F.coalesce(F.sum("found").over(before), F.lit(0)).alias("documents"),
                            F.coalesce(F.max("last").over(before), F.lit(-1)).cast("long").alias("last_end"))

    ids = F.concat(F.when(F.col("split"), F.array(F.col("shift").cast("long"))).otherwise(F.array().cast("array<long>")),
                   F.filter("ends", lambda e: e % width == F.col("shift")))
    stops = F.transform(ids, lambda e: ((F.col("begin") + e) / F.lit(width)).cast("long") - 1)
    whole = F.when(F.col("size") % width == 0, (F.col("size") / F.lit(width)).cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"size is no multiple of {width} bytes: "), "file")).cast("long"))
    stitched = blocks.select(*BLOCK, "ends").join(scanned, BLOCK).select("file", "documents", "last_end", "final", whole.alias("tokens"), stops.alias("stops"))
    is_open = F.col("final") & (F.coalesce(F.array_max("stops"), "last_end") + 1 < F.col("tokens"))
    stops = F.when(is_open, F.array_append("stops", F.col("tokens"))).otherwise(F.col("stops"))
    found = stitched.withColumn("stops", stops).select("*", F.posexplode("stops").alias("n", "stop"))
    start = F.when(F.col("n") == 0, F.col("last_end")).otherwise(F.get("stops", F.col("n") - 1)) + 1
    return found.select("file", (F.col("documents") + F.col("n")).alias("document"), start.alias("start"),
                        (F.col("stop") - start).alias("n_tokens"))


def _search(spark: SparkSession, path: str, mark: bytes, block_bytes: int) -> DataFrame:
    """The blocks of all files, in the order of ``range`` and ``block``: their length, the first and last bytes
    in hex, and ``ends``, the places behind each occurrence of the separator's bytes. For each remainder of
    these places by the id's width, ``found`` counts them and ``last`` has the greatest."""
    width = len(mark)
    cut = bytes([next((b for b in mark if b), 0)])
    lines = (spark.read.option("recursiveFileLookup", "true").option("encoding", "ISO-8859-1")
             .option("lineSep", cut.decode("latin-1")).text(path))
    # The reader takes the cutting byte away. A file's end may get one too many, which completes no id.
    lines = lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
                         F.col("_metadata.file_block_start").alias("range"),
                         F.concat(F.col("value").cast("binary"), F.lit(cut)).alias("content"))

    def summary(place: tuple[str, int, int], block: int, parts: list[np.ndarray]) -> pa.RecordBatch:
        data = np.concatenate(parts)
        hit = np.ones(max(len(data) - width + 1, 0), bool)
        for i, byte in enumerate(mark):
            hit &= data[i:i + len(hit)] == byte
        ends = np.flatnonzero(hit) + width
        of_shift = [ends[ends % width == shift] for shift in range(width)]
        row = {"file": place[0], "size": place[1], "range": place[2], "block": block, "bytes": len(data),
               "head": data[:width].tobytes().hex().upper(), "tail": data[-width:].tobytes().hex().upper(),
               "found": [len(e) for e in of_shift], "last": [int(e[-1]) if len(e) else None for e in of_shift]}
        return pa.RecordBatch.from_pydict({k: pa.array([v], pa.list_(pa.int64()) if k in ("found", "last") else None) for k, v in row.items()}
                                          | {"ends": pa.array([ends], pa.list_(pa.int64()))})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, block, parts, held = None, 0, [], 0
        for batch in batches:
            if not len(batch):
                continue
            data, start = text_bytes(batch["content"])
            file = batch["file"].dictionary_encode().indices.to_numpy()
            offset = batch["range"].to_numpy()
            change = np.flatnonzero((np.diff(file) != 0) | (np.diff(offset) != 0)) + 1
            for a, b in zip([0, *change], [*change, len(batch)]):
                here = tuple(batch[c][int(a)].as_py() for c in ("file", "size", "range"))
                if parts and (here != place or held >= block_bytes):
                    yield summary(place, block, parts)
                    block, parts, held = block + 1, [], 0
                place = here
                parts.append(data[start[a]:start[b]].copy())
                held += len(parts[-1])
        if parts:
            yield summary(place, block, parts)

    return lines.mapInArrow(search, "file string, size long, range long, block long, bytes long, head string, tail string, "
                                    "found array<long>, last array<long>, ends array<long>")
