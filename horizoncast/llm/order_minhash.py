"""Order MinHash fingerprints: likeness that falls with edit distance.

A text is read as pieces of at most twelve characters that end at blanks. Where
a run without blanks is longer, a piece starts at each of its characters, so an
edit changes only the pieces around it. A text's
k-mers are runs of three pieces, each numbered by how often it occurred before.
Hashes deal the k-mers into 64 registers; each register takes its two smallest,
puts them back into text order and hashes the pair. So both lost and reordered
passages change registers.

Everything is built-in array functions within one row; long texts need no more
than arrays of one number per piece.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Group 1 is the piece. A word that ends within it is passed whole, a longer run by one character.
PIECE = r"(?=(\S{1,12}\s*))(?:\S{1,12}+(?!\S)\s*|\S)"
REGISTER_BITS = 6
PLACE_BITS = 28
_HASH_BITS = 63 - PLACE_BITS
_PLACE = (1 << PLACE_BITS) - 1


def _with_place(hashed: Column, place: Column) -> Column:
    """One number that sorts by hash, then by place in the text."""
    top = F.shiftleft(F.shiftrightunsigned(hashed, 64 - _HASH_BITS), PLACE_BITS)
    return top.bitwiseOR(place.cast("long"))


def _register(value: Column) -> Column:
    return F.shiftright(value, 63 - REGISTER_BITS)


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``: one number per filled register of column ``text``.

    Equal texts have equal fingerprints; null and blank texts have empty ones.
    """
    kept = df.columns
    hashes, kmers, starts, numbered, chosen = (f"{name}_{part}" for part in ("h", "k", "s", "n", "c"))
    at = lambda column, i: F.get(F.col(column), i)
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PIECE), F.lit(1))
    df = df.withColumn(hashes, F.transform(pieces, lambda p: F.xxhash64(p)))
    df = df.withColumn(kmers, F.sort_array(F.transform(
        F.col(hashes), lambda h, i: _with_place(F.xxhash64(h, at(hashes, i + 1), at(hashes, i + 2)), i))))
    # Where equal k-mers begin, and one past the end.
    same = lambda x, i: F.shiftright(x, PLACE_BITS) == F.shiftright(at(kmers, i - 1), PLACE_BITS)
    marks = F.transform(F.col(kmers), lambda x, i: F.when((i > 0) & same(x, i), -1).otherwise(i))
    df = df.withColumn(starts, F.concat(F.filter(marks, lambda i: i >= 0), F.array(F.size(kmers))))

    def occurrences(start: Column, r: Column) -> Column:
        run = F.slice(F.col(kmers), start + 1, F.coalesce(at(starts, r + 1), start) - start)
        return F.transform(run, lambda x, n: F.coalesce(_with_place(
            F.xxhash64(F.shiftright(x, PLACE_BITS), n), x.bitwiseAND(_PLACE)), F.lit(0)))

    df = df.withColumn(numbered, F.sort_array(F.flatten(F.transform(F.col(starts), occurrences))))
    df = df.withColumn(chosen, F.filter(F.col(numbered), lambda x, i: (i < 2) | (
        _register(at(numbered, i - 2)) != _register(x))))

    def pair(x: Column, i: Column) -> Column:
        following = at(chosen, i + 1)
        both = F.coalesce(_register(following) == _register(x), F.lit(False))
        place = lambda v: v.bitwiseAND(_PLACE)
        a, b = F.shiftright(x, PLACE_BITS), F.shiftright(following, PLACE_BITS)
        mixed = F.when(~both, F.xxhash64(a)).when(place(x) < place(following), F.xxhash64(a, b)).otherwise(F.xxhash64(b, a))
        first = F.coalesce(_register(at(chosen, i - 1)) != _register(x), F.lit(True)) | (i == 0)
        value = F.shiftleft(_register(x), 26).bitwiseOR(F.shiftrightunsigned(mixed, 38))
        return F.when(first, value).otherwise(F.lit(-1))

    df = df.withColumn(name, F.filter(F.transform(F.col(chosen), pair), lambda v: v >= 0))
    return df.select(*kept, name)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal registers, from 0 to 1; two empty fingerprints are equal."""
    filled = F.size(a) + F.size(b)
    return F.when(filled == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / filled)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.hex(v), 8, "0")), "")


def with_follower(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, Window]:
    """Rows of ``docs`` (doc_id, text) dealt so that each stands before its follower.

    Order is descending doc_id, nulls last, equal ids by text hash; the first
    document follows the last. Documents are dealt into blocks by quantiles of
    doc_id, and each block also gets a copy (``guest``) of the row that follows
    its last one. Returns the rows and the window that orders each block.
    """
    docs = docs.withColumn("tie", F.xxhash64("text"))
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = docs.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0]
    edges = F.array(*[F.lit(e) for e in sorted(set(edges or []))]).cast("array<long>")
    block = F.when(F.col("doc_id").isNull(), -1).otherwise(F.size(F.filter(edges, lambda e: e <= F.col("doc_id"))))
    docs = docs.withColumn("block", block)
    # One row for each block: its first document, which follows the block above.
    heads = sorted(docs.groupBy("block").agg(F.max(F.struct("doc_id", "tie")).alias("head")).collect(), reverse=True)
    hosts = [(heads[i - 1].block, h.block, h.head.doc_id, h.head.tie) for i, h in enumerate(heads)]
    hosts = F.broadcast(spark.createDataFrame(hosts, "host int, block int, doc_id long, tie long"))
    guests = docs.alias("d").join(hosts.alias("h"), (F.col("d.block") == F.col("h.block"))
                                  & F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.tie") == F.col("h.tie")))
    guests = guests.select("d.doc_id", "d.text", "d.tie", F.col("h.host").alias("block"), F.lit(True).alias("guest"))
    rows = docs.withColumn("guest", F.lit(False)).unionByName(guests)
    return rows, Window.partitionBy("block").orderBy("guest", F.col("doc_id").desc_nulls_last(), F.col("tie").desc())


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of the same documents with an edited end.

    The edit replaces the last third of a text by the beginning of the next
    document. ``near_edited`` and ``near_next`` are the likeness of a document's
    fingerprint to its edited text's and to the next document's.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows, order = with_follower(spark, docs)
    n_chars = F.length("text").cast("long")
    tail = F.floor(F.length("text") / 3).cast("int")
    rows = rows.withColumn("following", F.lead("text").over(order)).withColumn("n_chars", n_chars)
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - tail),
                      F.substring(F.coalesce("following", F.lit("")), F.lit(1), tail))
    rows = with_fingerprint(rows.withColumn("edited", edited).drop("following"), "text", "own")
    rows = with_fingerprint(rows.drop("text"), "edited", "other")
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
    rows = rows.withColumn("next", F.lead("own").over(order)).filter(~F.col("guest"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("other")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("other")).alias("near_edited"),
        likeness(F.col("own"), F.col("next")).alias("near_next"))
