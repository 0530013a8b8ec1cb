"""Secrets in texts: pattern findings, with false positives removed by a forest.

A pattern finds long runs of key-like characters with a digit, and whatever is
assigned to a name such as ``password``: values of at least four characters
without blanks, quoted or not, but no calls or references. A random forest
then judges each finding by its length, the changes between kinds of characters,
how much of it dictionary words cover, whether it stands in a path or address,
and the words around it. The dictionary holds the words that several documents
use.

The forest learns from labelled findings. ``assigned_secrets`` labels findings
in the corpus itself: values assigned to a name such as ``token`` or ``api_key``
are secrets, unless they are plain words without quotes. Other findings near
such a name are unclear and not learned. Each labelled finding is also learned
without its surroundings, so that its own shape can decide where they say
nothing.

Defined cases: null and empty texts have no findings; repeated rows have
findings each; labels of one kind only are applied as they are; empty tables
give no rows.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from horizoncast.session import Workspace

NAME = "(?i:key|token|secret|passw|pwd|auth|credential)"
NAMES = rf"{NAME}\w*\W*$"
#: Names whose values are findings whatever they look like.
_TELLING = "(?i:token|secret|passw|pwd|credential|(?:api|access|private|auth)[_-]?key)"
_QUOTE = r"\\?[\"']?"
# The short conditions come first, since most places fail them.
_ASSIGNED = rf"(?<=[=:\s\"'])(?<=[=:]\s{{0,3}}{_QUOTE})(?<={_TELLING}\w{{0,24}}{_QUOTE}\s{{0,3}}[=:]\s{{0,3}}{_QUOTE})"
_QUOTED = r"(?<=\")[^\s\"]{4,}?(?=\\?\")|(?<=')[^\s']{4,}?(?=\\?')"
_PLAIN = r"[^\s\"'<>(){}\[\],;&]"
_UNQUOTED = rf"(?<![\"'])(?![\w.]*[(\[{{]|[$=:\\])(?=[^\s\"']{{4}}){_PLAIN}+(?:&(?!\w+=){_PLAIN}*){{0,20}}(?<![.:?])"
_RUN = "[A-Za-z0-9_+/-]"
# A run ends at "=" unless that pads it, and is no secret's name that a value follows.
_KEY_LIKE = (rf"(?<!{_RUN})(?=[A-Za-z_+/-]{{0,64}}[0-9])(?={_RUN}{{16}}|{_RUN}{{15}}=(?![\w+/=-])|{_RUN}{{14}}==(?![\w+/=-]))"
             rf"(?!\w{{0,64}}{NAME}\w{{0,64}}=[\w\"'+/$-]){_RUN}+(?:={{1,2}}(?![\w+/=-]))?")
CANDIDATE = rf"{_ASSIGNED}(?:{_QUOTED}|{_UNQUOTED})|{_KEY_LIKE}"
WORD_BUCKETS = 16
LABELLED_ROWS = 20_000
DICTIONARY_DOCUMENTS = 3
MASK = "[secret]"


def find_candidates(docs: DataFrame) -> DataFrame:
    """One row per finding in ``docs`` (row, text): place, before, found, after and start.

    ``before`` is the text since the previous finding. A last row with null
    ``found`` holds the rest of the text.
    """
    pattern = F.lit(CANDIDATE)
    hit = docs.filter(F.col("text").rlike(CANDIDATE))
    parts = F.arrays_zip(F.split("text", CANDIDATE, -1).alias("before"),
                         F.regexp_extract_all("text", pattern, F.lit(0)).alias("found"))
    rows = hit.select("row", F.posexplode(parts).alias("place", "part")).select("row", "place", "part.before", "part.found")
    order = Window.partitionBy("row").orderBy("place")
    length = F.length("before") + F.coalesce(F.length("found"), F.lit(0))
    return rows.withColumn("after", F.lead("before").over(order)).withColumn(
        "start", F.sum(length).over(order) - F.coalesce(F.length("found"), F.lit(0)))


def dictionary(docs: DataFrame) -> DataFrame:
    """Lower-case words of at least three letters that several documents use."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    return docs.select(F.explode(words).alias("word")).filter(F.length("word") >= 3).groupBy("word").count() \
        .filter(F.col("count") >= DICTIONARY_DOCUMENTS).select("word")


def _covered(findings: DataFrame, words: DataFrame) -> DataFrame:
    """row, place and the characters of the finding that dictionary words cover."""
    runs = F.split(F.lower("found"), r"[^\p{L}]+")
    return findings.select("row", "place", F.explode(runs).alias("word")).filter(F.length("word") >= 3).join(words, "word") \
        .groupBy("row", "place").agg(F.sum(F.length("word")).alias("covered"))


SHAPE = ["length", "changes", "digits", "capitals", "covered_share", "slashes"]
AROUND = ["named", "assigned", "quoted", "in_path", *[f"word_{i}" for i in range(WORD_BUCKETS)]]


def with_features(findings: DataFrame, words: DataFrame) -> DataFrame:
    found, length = F.col("found"), F.length("found")
    share = lambda pattern: F.length(F.regexp_replace(found, pattern, "")) / length
    kinds = found
    for pattern, kind in ((r"[A-Z]+", "A"), (r"[a-z]+", "a"), (r"[0-9]+", "0"), (r"[_+/=-]+", "-")):
        kinds = F.regexp_replace(kinds, pattern, kind)
    before, after = F.right("before", F.lit(60)), F.left(F.coalesce("after", F.lit("")), F.lit(1))
    word = F.pmod(F.xxhash64(F.lower(F.regexp_extract(before, r"(\w+)\W*$", 1))), F.lit(WORD_BUCKETS))
    features = {
        "length": length, "changes": (F.length(kinds) - 1) / length, "digits": share("[^0-9]"), "capitals": share("[^A-Z]"),
        "covered_share": F.coalesce("covered", F.lit(0)) / length, "slashes": F.length(F.regexp_replace(found, "[^/]", "")),
        "named": before.rlike(NAMES), "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "quoted": before.rlike("[\"']$") & after.isin("'", '"'), "in_path": before.rlike(r"[./\\@?&]$") | after.isin(".", "@", "\\"),
        **{f"word_{i}": word == i for i in range(WORD_BUCKETS)}}
    rows = findings.filter("found IS NOT NULL").join(_covered(findings.filter("found IS NOT NULL"), words), ["row", "place"], "left")
    return rows.select("row", "place", "start", "before", "found", "after",
                       *[value.cast("double").alias(name) for name, value in features.items()])


def assigned_secrets(findings: DataFrame) -> DataFrame:
    """``findings`` with label 1 for values assigned to a secret's name, null for unclear ones, else 0."""
    assigned = (F.col("named") == 1) & (F.col("assigned") == 1)
    # Copies of a secret can make it a dictionary word; capitals or digits within still tell it from one.
    words = (F.col("quoted") == 0) & (F.col("covered_share") > 0.9) & F.col("found").rlike(r"^\p{Lu}?[^\p{Lu}0-9]+$")
    near = F.concat(F.right("before", F.lit(60)), "found").rlike(NAME)
    return findings.withColumn("label", F.when(assigned, F.when(words, 0.0).otherwise(1.0)).when(~near, 0.0))


def judge_findings(labelled: DataFrame, findings: DataFrame) -> DataFrame:
    """``findings`` with column ``score``, the forest's probability of a secret.

    At most LABELLED_ROWS labelled findings of each kind, in hash order, are
    learned.
    """
    columns = [*SHAPE, *AROUND]
    order = [F.xxhash64("found", "before"), F.col("row"), F.col("place")]
    secret, plain = (labelled.filter(F.col("label") == label).orderBy(*order).limit(LABELLED_ROWS) for label in (1, 0))
    sample = secret.unionByName(plain).select("label", *columns)
    kinds = [r.label for r in sample.select("label").distinct().collect()]
    if len(kinds) < 2:
        return findings.withColumn("score", F.lit(float(kinds[0]) if kinds else 0.0))
    bare = sample.select("label", *SHAPE, *[F.lit(0.0).alias(c) for c in AROUND])
    assemble = VectorAssembler(inputCols=columns, outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=7, featuresCol="features", labelCol="label")
    model = forest.fit(assemble.transform(sample.unionByName(bare)))
    judged = model.transform(assemble.transform(findings))
    return judged.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def scan_secrets(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Texts with findings, their parts, and the judged findings of ``docs``.

    The first holds row and doc (all columns), the others refer to its rows.
    """
    work = Workspace(spark, "secrets")
    held = docs.filter(F.col("text").rlike(CANDIDATE))
    held = work.store(held.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "held")
    parts = work.store(find_candidates(held.select("row", "doc.text")), "parts")
    findings = work.store(with_features(parts, dictionary(docs)), "findings")
    return held, parts, judge_findings(assigned_secrets(findings), findings)


def mask_secrets(spark: SparkSession, docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` with every secret in column ``text`` replaced by MASK; other columns stay."""
    columns = docs.columns
    held, parts, judged = scan_secrets(spark, docs)
    secret = judged.select("row", "place", (F.col("score") >= least).alias("secret"))
    piece = F.concat("before", F.when(F.col("secret"), MASK).otherwise(F.coalesce("found", F.lit(""))))
    texts = parts.join(secret, ["row", "place"], "left").select("row", F.struct("place", piece.alias("piece")).alias("piece")) \
        .groupBy("row").agg(F.array_join(F.sort_array(F.collect_list("piece")).getField("piece"), "").alias("masked"))
    masked = held.join(texts, "row").select(*[F.col("masked").alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns])
    clean = docs.filter(~F.coalesce(F.col("text").rlike(CANDIDATE), F.lit(False)))
    return clean.unionByName(masked)


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every finding in all documents with the forest's score."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    held, _, judged = scan_secrets(spark, docs)
    return judged.join(held.select("row", "doc.doc_id"), "row").select(
        "doc_id", "start", F.length("found").cast("long").alias("length"), "score", (F.col("score") >= 0.5).alias("secret"))
