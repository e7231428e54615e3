"""Best-fit packing of tokenised documents into sequences of bounded length.

Pieces are dealt into groups of similar size. Each group is packed best fit decreasing, and a
lower bound from dual feasible functions certifies its number of sequences. A group above its
bound gives up the documents of its unfilled sequences, a certified group only those of its emptiest
sequence. These are dealt into new groups and packed again, until all groups are certified or a turn
saves no sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolens.llm.scan import slices
from cardiolens.llm.tokens import word_encoder
from cardiolens.sources.tables import materialise

CAPACITY = 2048
END_ID = 0
GROUP_PIECES = 20_000
BATCH_BYTES = 8 << 20

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def read_tokenizer(path: str) -> str:
    """The text of a ``tokenizers`` JSON file, to be sent to the tasks with their code."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 keep_ids: bool = False) -> DataFrame:
    """Tokenise every whole text, close it with ``end_id`` and cut what exceeds ``capacity``.

    Takes ``doc_id`` and ``text``; returns one row per piece: doc_id, piece (from 0), start (the
    document's ids before it), length and ids_crc32 (of little-endian unsigned 32-bit ids), and with
    ``keep_ids`` the ids themselves. A cut document's first piece takes the remainder, all others
    are full. A null or empty text is one piece that holds only the closing id. Repeated rows are
    separate documents.
    """
    extra = ", ids binary" if keep_ids else ""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_json)
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                yield _cut_batch(part, encoder, capacity, end_id, keep_ids)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA + extra)


def _cut_batch(batch, encoder, capacity, end_id, keep_ids):
    ids, start = encoder.encode(batch["text"])
    doc, piece, begin, length, crc, kept = [], [], [], [], [], []
    end = np.array([end_id], "<u4")
    for i in range(len(start) - 1):
        own = np.concatenate([ids[start[i]:start[i + 1]], end]).astype("<u4", copy=False)
        first = len(own) % capacity or capacity
        edges = [0, *range(first, len(own) + 1, capacity)]
        for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            doc.append(i)
            piece.append(k)
            begin.append(a)
            length.append(b - a)
            crc.append(zlib.crc32(own[a:b]))
            if keep_ids:
                kept.append(own[a:b].tobytes())
    columns = {"doc_id": batch["doc_id"].take(pa.array(doc, pa.int64())), "piece": pa.array(piece, pa.int32()),
               "start": pa.array(begin, pa.int64()), "length": pa.array(length, pa.int64()),
               "ids_crc32": pa.array(crc, pa.int64())}
    if keep_ids:
        columns["ids"] = pa.array(kept, pa.binary())
    return pa.RecordBatch.from_pydict(columns)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A proven lower bound on the sequences that pieces of these lengths need.

    Takes the best of three families: the plain sum; rounding x to floor((k+1)x/C)/k unless it is a
    multiple of C/(k+1); and, per threshold t, counting pieces over C-t as full and leaving out
    those under t.
    """
    if not len(lengths):
        return 0
    size = np.arange(capacity + 1)
    many = np.bincount(lengths, minlength=capacity + 1)
    best = -(-int(lengths.sum()) // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * size
        # In units of 1/(k*C), so that the bound is computed in whole numbers.
        value = np.where(scaled % capacity == 0, k * size, scaled // capacity * capacity)
        best = max(best, -(-int((many * value).sum()) // (k * capacity)))
    count, total = np.cumsum(many), np.cumsum(many * size)
    t = np.arange(1, capacity // 2 + 1)
    middle = total[capacity - t] - total[t - 1]
    return max(best, int((count[-1] - count[capacity - t] - (-middle // capacity)).max()))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length (given in falling order): the fullest bin that still has room.

    Open bins are kept by their free room, with one bit per room that any bin has, so each step
    finds its bin by bit arithmetic.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i, n in enumerate(lengths.tolist()):
        fits = rooms >> n
        if fits:
            room = n + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, b, opened = capacity, opened, opened + 1
        bins[i], offsets[i] = b, capacity - room
        by_room[room - n].append(b)
        if room > n:
            rooms |= 1 << (room - n)
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Assign every piece a sequence_id and an offset, in as few sequences as it can.

    Takes rows with doc_id, piece and ``length`` from 1 to ``capacity`` and returns them with
    sequence_id and offset; sequences are gapless from 0. Other columns stay as they are, whatever their
    names, but a sequence_id or offset that the rows already have is replaced. No rows give no sequences.
    """
    names = {c: c if c in ("doc_id", "piece", "length") else f"other_{i}" for i, c in enumerate(pieces.columns)
             if c not in ("sequence_id", "offset")}
    pieces = materialise(pieces.select(*[F.col(f"`{c}`").alias(name) for c, name in names.items()]), "pieces")
    schema = pieces.schema.simpleString()[7:-1].replace(":", " ")

    def pack_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], kind="stable")
        lengths = group["length"].to_numpy()
        bins, offset = best_fit_decreasing(lengths, capacity)
        load = np.bincount(bins, lengths)
        certified = len(load) == fewest_sequences(lengths, capacity)
        stays = np.arange(len(load)) != load.argmin() if certified else load == capacity
        return group.assign(bin=bins, offset=offset, stays=stays[bins])

    done, rest, turn, opened = [], pieces, 0, None
    while True:
        groups = max(1, -(-rest.count() // group_pieces))
        dealt = rest.withColumn("packed_in", F.pmod(F.xxhash64("doc_id", "piece", F.lit(turn)), F.lit(groups)).cast("int"))
        packed = materialise(dealt.groupBy("packed_in").applyInPandas(
            pack_group, f"{schema}, packed_in int, bin long, offset long, stays boolean"), "packed")
        # What a turn takes over was packed in ``opened`` sequences before; without a gain the exchange ends.
        sequences = packed.select("packed_in", "bin", "stays").distinct().groupBy("stays").count().collect()
        counts = {r["stays"]: r["count"] for r in sequences}
        last = groups == 1 or opened is not None and sum(counts.values()) >= opened
        numbered = packed.withColumn("sequence_id", (F.lit(turn).cast("long") * (1 << 50))
                                     + F.col("packed_in").cast("long") * (1 << 24) + F.col("bin"))
        done.append((numbered if last else numbered.filter("stays")).select(*pieces.columns, "sequence_id", "offset"))
        if last:
            break
        turn, opened = turn + 1, counts.get(False, 0)
        rest = packed.filter("NOT stays").select(*pieces.columns)
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out.select(*[F.col(name).alias(c) for c, name in names.items()], "sequence_id", "offset")
