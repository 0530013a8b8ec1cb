"""Token counts of the sections of documents, from one encoding of the whole text.

Encoding sections on their own gives other tokens than encoding the document
they stand in. Here the whole document is encoded once, each token's character
span is matched with the sections' intervals, and a token that crosses a
boundary goes to one section by a stated rule:

``most``   the section with most of its characters, the earlier one on a tie
``first``  the section with its first character
``last``   the section with its last character

So the counts of a document's sections always add up to its tokens.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from horizoncast.llm.encoding import read_tokenizer, span_encoder, tokenizer_path
from horizoncast.session import ship_package

OUTPUT_ROWS = 50_000


def line_lengths(text: Column) -> Column:
    """Characters of each line, its line feed included."""
    lines = F.split(text, "\n")
    last = F.size(lines) - 1
    return F.transform(lines, lambda line, i: F.length(line) + F.when(i < last, 1).otherwise(0))


def count_by_section(spans: np.ndarray, lengths: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each of the consecutive sections with these lengths."""
    ends = np.cumsum(lengths)
    first = np.searchsorted(ends, spans[:, 0], side="right")
    last = np.searchsorted(ends, np.maximum(spans[:, 1] - 1, spans[:, 0]), side="right")
    owner = last.copy() if rule == "last" else first.copy()
    if rule == "most":
        for i in np.flatnonzero(first != last):
            edges = np.concatenate([[spans[i, 0]], ends[first[i] : last[i]], [spans[i, 1]]])
            owner[i] = first[i] + int(np.argmax(np.diff(edges)))
    return np.bincount(np.minimum(owner, len(lengths) - 1), minlength=len(lengths))


def attribute_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, rule: str = "most") -> DataFrame:
    """Tokens per section of ``docs`` (doc_id, text, lengths).

    ``lengths`` holds the characters of the document's consecutive sections and
    must add up to the text's. Returns doc_id, section (from 0), start, n_chars
    and n_tokens for every section. A null or empty text has one empty section;
    empty sections count no tokens; repeated rows are counted each; an empty
    table gives no rows.
    """
    if rule not in ("most", "first", "last"):
        raise ValueError(f"unknown rule: {rule}")
    ship_package(spark)
    tokenizer_json = read_tokenizer(tokenizer_file)
    names = ["doc_id", "section", "start", "n_chars", "n_tokens"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]

    def count(batches):
        encoder = span_encoder(tokenizer_json)

        def rows(held):
            ids, lengths, counts = zip(*held)
            sizes = [len(x) for x in lengths]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([
                pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), sizes))),
                np.concatenate([np.arange(n) for n in sizes]),
                np.concatenate([np.cumsum(x) - x for x in lengths]),
                np.concatenate(lengths), np.concatenate(counts)], types)], names=names)

        for batch in batches:
            held, n = [], 0
            for doc_id, text, lengths in zip(*(batch.column(i) for i in range(3))):
                text = text.as_py() or ""
                lengths = np.array(lengths.as_py() or [0], dtype=np.int64)
                if lengths.sum() != len(text):
                    raise ValueError(f"sections of document {doc_id} do not add up to its text")
                held.append((doc_id.as_py(), lengths, count_by_section(encoder.encode(text), lengths, rule)))
                n += len(lengths)
                if n >= OUTPUT_ROWS:
                    yield rows(held)
                    held, n = [], 0
            if held:
                yield rows(held)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.col("lengths").cast("array<long>")).mapInArrow(
        count, "doc_id long, section int, start long, n_chars long, n_tokens long")


def line_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return attribute_tokens(spark, docs.withColumn("lengths", line_lengths(F.col("text"))),
                            tokenizer_path("byte_bpe_50k.json"))
