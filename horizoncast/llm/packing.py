"""Best-fit packing of tokenised documents into fixed-length sequences.

Documents are dealt into groups of bounded size and packed there by best-fit
decreasing. Dual feasible functions give a lower bound on the sequences that
any packing needs; a group that meets its bound is certified. While the whole
stays above the bound of all pieces, groups hand over the documents of their
loosest sequences, which are dealt anew and packed again.

Defined cases: a null text is an empty document and holds only its end id; a
document longer than a sequence is cut so that only its first piece can be
shorter; repeated rows are separate documents; an empty table gives no rows.
Only ``doc_id`` and ``text`` are read, so other columns cannot clash.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.encoding import id_encoder, id_width, narrow_ids, read_tokenizer, tokenizer_path, wide_ids
from horizoncast.session import Workspace, ship_package

GROUP_PIECES = 50_000
OUTPUT_BYTES = 4 << 20

_PIECES = "row long, doc_id long, piece int, start long, length long, ids binary"
_PLACES = "row long, piece int, length long, sequence_id long, offset long, free long, bound long"


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``n`` ids."""
    first = n if n <= capacity else n % capacity or capacity
    return [(0, first), *((at, capacity) for at in range(first, n, capacity))]


def encode_pieces(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int, width: int) -> DataFrame:
    """One row per piece, with its ids as little-endian integers of ``width`` bytes."""
    end = int(end_id).to_bytes(4, "little")

    def encode(batches):
        encoder = id_encoder(tokenizer_json)
        schema = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("piece", pa.int32()),
                            ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        for batch in batches:
            rows, held = [], 0
            for row, doc_id, text in zip(*(batch.column(i) for i in range(3))):
                ids = encoder.encode(text.as_py()) + end
                for piece, (start, length) in enumerate(piece_bounds(len(ids) // 4, capacity)):
                    rows.append((row.as_py(), doc_id.as_py(), piece, start, length,
                                 narrow_ids(ids[4 * start : 4 * (start + length)], width)))
                held += len(ids)
                if held > OUTPUT_BYTES:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"),
                           F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return numbered.mapInArrow(encode, _PIECES)


def lower_bound(counts: np.ndarray) -> int:
    """Sequences that any packing needs; ``counts[n]`` pieces have length n."""
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * lengths)
    best = -(-int(total[-1]) // capacity)
    for small in range(1, capacity // 2 + 1):
        # Pieces over capacity - small fill a sequence alone, those under small weigh nothing.
        alone = int(number[-1] - number[capacity - small])
        between = int(total[capacity - small] - total[small - 1])
        best = max(best, alone + -(-between // capacity))
    for k in range(1, 17):
        # A piece weighs its length in (k + 1)-ths of a sequence, rounded down, over k.
        parts = lengths * (k + 1)
        weight = np.where(parts % capacity == 0, lengths * k, (parts // capacity) * capacity)
        best = max(best, -(-int((counts * weight).sum()) // (k * capacity)))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece and the free room of each sequence.

    Longest first, each piece goes where it leaves the least room. The open
    sequences are kept by their free room, with one bit for each room in use.
    """
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    free: list[int] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    used = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fits = used >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                used ^= 1 << room
        else:
            at, room = len(free), capacity
            free.append(capacity)
        sequence[i], offset[i] = at, capacity - room
        free[at] = room = room - length
        if room:
            by_room[room].append(at)
            used |= 1 << room
    return sequence, offset, np.array(free, dtype=np.int64)


def _pack_groups(pieces: DataFrame, n: int, capacity: int, turn: int) -> DataFrame:
    """Deal ``pieces`` (row, piece, length) into groups and pack each."""
    groups = max(1, math.ceil(n / GROUP_PIECES))

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["length", "row", "piece"], ascending=[False, True, True], ignore_index=True)
        lengths = frame["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        return pd.DataFrame({
            "row": frame["row"], "piece": frame["piece"], "length": lengths,
            "sequence_id": sequence + (int(frame["dealt"].iloc[0]) << 20) + (turn << 56),
            "offset": offset, "free": free[sequence],
            "bound": lower_bound(np.bincount(lengths, minlength=capacity + 1)),
        })

    dealt = F.pmod(F.xxhash64("row", "piece", F.lit(turn)), F.lit(groups))
    return pieces.withColumn("dealt", dealt).groupBy("dealt").applyInPandas(pack, _PLACES)


def _sequences(places: DataFrame) -> int:
    return places.filter("offset = 0").count()


def place_pieces(work: Workspace, pieces: DataFrame, capacity: int, turns: int = 6) -> DataFrame:
    """(row, piece, sequence_id, offset) for pieces (row, piece, length)."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        counts[length] = n
    bound = lower_bound(counts)
    places = work.store(_pack_groups(pieces, int(counts.sum()), capacity, 0), "places-0")
    total = _sequences(places)
    for turn in range(1, turns + 1):
        if total == bound:
            break
        # Sequences with room for a sixteenth more are open to exchange.
        loose = places.filter(F.col("free") * 16 >= capacity)
        n, before = loose.count(), _sequences(loose)
        if before < 2:
            break
        again = work.store(_pack_groups(loose.select("row", "piece", "length"), n, capacity, turn), f"again-{turn}")
        saved = before - _sequences(again)
        if saved <= 0:
            break
        places = work.store(places.filter(F.col("free") * 16 < capacity).unionByName(again), f"places-{turn}")
        total -= saved
    return places.select("row", "piece", "sequence_id", "offset")


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int = 0,
                   capacity: int = 2048) -> DataFrame:
    """Packed sequences of ``docs`` (doc_id, text), one row per document piece.

    Returns doc_id, piece, start (ids of the document before the piece),
    length, ids (binary, little-endian unsigned 32-bit), sequence_id and offset
    (the piece's place in its sequence; offsets leave no gap).
    """
    ship_package(spark)
    work = Workspace(spark, "packing")
    tokenizer_json = read_tokenizer(tokenizer_file)
    width = id_width(tokenizer_json, end_id)
    pieces = work.store(encode_pieces(docs, tokenizer_json, end_id, capacity, width), "pieces")
    places = place_pieces(work, pieces.select("row", "piece", "length"), capacity)
    packed = pieces.join(places, ["row", "piece"]).select(
        "doc_id", "piece", "start", "length", "sequence_id", "offset", "ids")

    def widen(batches):
        for batch in batches:
            ids = pa.array([wide_ids(x.as_buffer(), width) for x in batch.column(6)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], ids], names=batch.schema.names)

    return packed.mapInArrow(widen, packed.schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, ids as checksums."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    packed = pack_documents(spark, docs, tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
