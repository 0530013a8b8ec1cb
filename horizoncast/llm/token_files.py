"""Token ids of documents in compressed files with an offset index.

Each document's ids are compressed on their own with one shared zstandard
dictionary, trained on serialised id arrays, so short documents compress well
and can be read alone. The files are Parquet tables below one folder:

``segments``    runs of documents in ascending ``doc_id``: their ids, token
                counts, the end of each document's frame within ``data``, and
                the hash of the dictionary the frames need
``dictionary``  the dictionary, its hash and the bytes per stored id

Defined cases: a null text is an empty document and holds only its end id;
null ids come first; rows that share an id stand in an order their content
fixes; an empty table gives files without segments. Only ``doc_id`` and
``text`` are read, so other columns cannot clash.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.encoding import id_encoder, id_width, narrow_ids, read_tokenizer, tokenizer_path, wide_ids
from horizoncast.session import Workspace, run_dir, ship_package

SAMPLE_DOCUMENTS = 500
SAMPLE_CHARS = 32_768
DICTIONARY_BYTES = 65_536
SEGMENT_BYTES = 2 << 20

_SEGMENT = pa.schema([
    ("shard", pa.int32()), ("first", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("n_tokens", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("data", pa.binary()),
    ("dictionary", pa.string()),
])


def train_dictionary(docs: DataFrame, tokenizer_json: str, end_id: int, width: int) -> bytes:
    """Dictionary content from at most SAMPLE_DOCUMENTS different texts of moderate length.

    They are chosen by hash alone, so no task sends texts that are not used.
    """
    hashed = docs.select(F.col("text").cast("string").alias("text")).filter(F.length("text").between(1, SAMPLE_CHARS)) \
        .withColumn("hash", F.xxhash64("text"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_DOCUMENTS).agg(F.max("hash")).first()[0]
    texts = hashed.filter(F.col("hash") <= F.lit(last).cast("long")).dropDuplicates(["hash"]).orderBy("hash").collect()
    encoder, end = id_encoder(tokenizer_json), int(end_id).to_bytes(4, "little")
    samples = [narrow_ids(encoder.encode(r.text) + end, width) for r in texts]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[:DICTIONARY_BYTES]  # too few samples to train on: plain content


@functools.lru_cache(maxsize=2)
def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(content) if content else None
    return zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)


@functools.lru_cache(maxsize=2)
def _decompressor(content: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content) if content else None)


def _frames(docs: DataFrame, tokenizer_json: str, end_id: int, content: bytes, width: int) -> DataFrame:
    end = int(end_id).to_bytes(4, "little")

    def compress(batches):
        encoder, compressor = id_encoder(tokenizer_json), _compressor(content)
        for batch in batches:
            lengths, frames = [], []
            for text in batch.column(1):
                ids = encoder.encode(text.as_py()) + end
                lengths.append(len(ids) // 4)
                frames.append(compressor.compress(narrow_ids(ids, width)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(frames, pa.binary())],
                names=["doc_id", "n_tokens", "frame"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        compress, "doc_id long, n_tokens long, frame binary")


def _segments(frames: DataFrame, dictionary: str) -> DataFrame:
    """Join the frames of each ordered partition into segments of bounded size."""

    def join(batches):
        shard, first = TaskContext.get().partitionId(), 0
        ids, lengths, ends, data = [], [], [], bytearray()

        def segment():
            row = [[shard], [first], [ids], [lengths], [ends], [bytes(data)], [dictionary]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _SEGMENT)], schema=_SEGMENT)

        for batch in batches:
            for doc_id, n, frame in zip(*(batch.column(i) for i in range(3))):
                ids.append(doc_id.as_py())
                lengths.append(n.as_py())
                data += frame.as_py()
                ends.append(len(data))
                if len(data) >= SEGMENT_BYTES:
                    yield segment()
                    first += sum(lengths)
                    ids, lengths, ends, data = [], [], [], bytearray()
        if ids:
            yield segment()

    return frames.select("doc_id", "n_tokens", "frame").mapInArrow(
        join, "shard int, first long, doc_ids array<long>, n_tokens array<long>, ends array<long>, "
              "data binary, dictionary string")


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_file: str, path: str,
                      end_id: int) -> None:
    """Write the ids of ``docs`` (doc_id, text), each document followed by ``end_id``."""
    ship_package(spark)
    work = Workspace(spark, "token-files")
    tokenizer_json = read_tokenizer(tokenizer_file)
    width = id_width(tokenizer_json, end_id)
    content = train_dictionary(docs, tokenizer_json, end_id, width)
    name = hashlib.sha256(content).hexdigest()
    spark.createDataFrame([(name, width, bytearray(content))], "name string, width int, content binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")
    frames = work.store(_frames(docs, tokenizer_json, end_id, content, width), "frames")
    ordered = frames.withColumn("tie", F.xxhash64("frame"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    _segments(ordered, name).write.parquet(f"{path}/segments")
    work.drop("frames")


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids, per document.

    ``ids`` are little-endian unsigned 32-bit integers. With ``doc_ids`` only
    the frames of those documents are decompressed.
    """
    ship_package(spark)
    stored = spark.read.parquet(f"{path}/dictionary").first()
    content, width, name = bytes(stored.content), stored.width, stored.name
    segments = spark.read.parquet(f"{path}/segments")
    # One number for each file written: the ids it holds.
    totals = segments.select("shard", (F.col("first") + F.expr("aggregate(n_tokens, 0L, (a, n) -> a + n)")).alias("n"))
    before, shard_starts = 0, {}
    for shard, n in sorted(totals.groupBy("shard").agg(F.max("n")).collect()):
        shard_starts[shard] = before
        before += n
    wanted = None if doc_ids is None else set(doc_ids)
    if wanted is not None:
        segments = segments.filter(F.arrays_overlap("doc_ids", F.array(*map(F.lit, wanted)).cast("array<long>")))

    def decompress(batches):
        decompressor = _decompressor(content)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError("these segments were written with another dictionary")
                ids, starts, lengths, arrays = [], [], [], []
                at, start = 0, shard_starts[row["shard"]] + row["first"]
                for doc_id, n, end in zip(row["doc_ids"], row["n_tokens"], row["ends"]):
                    if wanted is None or doc_id in wanted:
                        raw = decompressor.decompress(row["data"][at:end])
                        ids.append(doc_id)
                        starts.append(start)
                        lengths.append(len(raw) // width)
                        arrays.append(wide_ids(raw, width))
                    at, start = end, start + n
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                     pa.array(arrays, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    columns = ["shard", "first", "doc_ids", "n_tokens", "ends", "data", "dictionary"]
    return segments.select(*columns).mapInArrow(decompress, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' ids to token files and return what reading them gives."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = run_dir(spark, "token-files")
    write_token_files(spark, docs, tokenizer_path("word_bpe_49k.json"), path, end_id=2)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
