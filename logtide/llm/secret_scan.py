"""Secrets in texts: random-looking strings, sifted by a random forest.

Patterns find strings that could be keys, tokens or passwords: long ones with
digits, and whatever is assigned to a name like ``password``.  Most finds in
real text are harmless numbers, digests, paths and names, so a random forest,
trained on labelled findings, judges each by its length, its changes between
character kinds, the share that dictionary words cover, whether it belongs to a
path, and the words next to it.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml import Pipeline
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run of 12 or more key characters with a digit in its first 64.
KEY_RUN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,63}[0-9])[A-Za-z0-9+/_-]{12,}+"
CONTEXT_CHARS = 40
#: Words that people build names and paths from; secrets hardly hold them.
DICTIONARY = (
    "account", "admin", "after", "application", "archive", "article", "backup", "before", "build", "cache", "category",
    "class", "client", "common", "config", "content", "count", "course", "data", "date", "default", "demo", "document",
    "download", "error", "event", "example", "file", "folder", "group", "home", "image", "index", "item", "language",
    "library", "list", "local", "main", "message", "model", "module", "name", "number", "object", "order", "page",
    "part", "path", "process", "product", "project", "public", "query", "record", "release", "report", "request",
    "resource", "sample", "script", "search", "section", "server", "service", "session", "setting", "source", "static",
    "status", "system", "table", "task", "template", "test", "text", "the", "time", "title", "type", "update", "upload",
    "user", "value", "version", "video", "view", "window", "with", "work",
)
SECRET_CUES = "password|passwd|pwd|secret|token|credential|auth|bearer|api.?key|access.?key|private.?key|signature"
HARMLESS_CUES = "commit|revision|sha-?[0-9]*|md5|checksum|digest|uuid|guid|hash|version|build|order|invoice|isbn|phone|card|page|ref"
#: A value of any length and characters after a secret cue and ``=`` or ``:``, up to its closing quote if it has one.
ASSIGNED = (
    r"(?<=[=:]\s{0,4}[\"']?)(?<=(?i:" + SECRET_CUES + r")[\"']?\s{0,4}[=:]\s{0,4}[\"']?)"
    r"(?:(?<=\")[^\"\n]++(?=\")|(?<=')[^'\n]++(?=')|(?<![\"'])[^\s\"'=:][^\s\"']*(?<![,;.)\]}]))"
)
CANDIDATE = f"{ASSIGNED}|{KEY_RUN}"
FEATURES = (
    "length", "transitions", "digits", "capitals", "variety", "dictionary", "slashes", "path_before", "path_after",
    "assigned", "secret_cue", "harmless_cue",
)


def find_candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, candidate, before, after`` for every string that could be a secret.

    ``before`` and ``after`` are up to CONTEXT_CHARS characters next to it.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where(F.col("text").rlike(CANDIDATE))
    found = texts.select(
        "doc_id",
        F.regexp_extract_all("text", F.lit(CANDIDATE), 0).alias("found"),
        F.transform(
            F.split("text", CANDIDATE, -1),
            lambda gap: F.struct(F.left(gap, F.lit(CONTEXT_CHARS)).alias("head"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("tail")),
        ).alias("gaps"),
    )
    return found.select("doc_id", F.posexplode("found").alias("i", "candidate"), "gaps").select(
        "doc_id", "candidate", F.expr("gaps[i].tail").alias("before"), F.expr("gaps[i + 1].head").alias("after")
    )


def with_features(findings: DataFrame) -> DataFrame:
    """Adds the FEATURES of ``candidate, before, after`` as double columns."""
    text, before, after = F.col("candidate"), F.coalesce("before", F.lit("")), F.coalesce("after", F.lit(""))
    size = F.greatest(F.length(text), F.lit(1))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    uncovered = F.length(F.regexp_replace(F.lower(text), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""))
    values = {
        "length": F.length(text),
        "transitions": count("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])") / size,
        "digits": count("[0-9]") / size,
        "capitals": count("[A-Z]") / size,
        "variety": F.size(F.array_distinct(F.split(F.left(text, F.lit(200)), ""))),
        "dictionary": 1 - uncovered / size,
        "slashes": count("/"),
        "path_before": before.rlike(r"[./\\~:]$"),
        "path_after": after.rlike(r"^[.:\\][A-Za-z0-9]"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$"),
        "secret_cue": before.rlike(rf"(?i)({SECRET_CUES})\W{{0,5}}$"),
        "harmless_cue": before.rlike(rf"(?i)({HARMLESS_CUES})\W{{0,5}}$"),
    }
    return findings.withColumns({f"f_{name}": value.cast("double") for name, value in values.items()})


def fit_secret_model(labelled: DataFrame, trees: int = 40, depth: int = 8) -> PipelineModel | None:
    """A random forest trained on ``candidate, before, after, is_secret`` (boolean).

    Rows without a candidate or a label are left out.  Gives None if none are left.
    """
    known = labelled.where("candidate is not null and is_secret is not null")
    if known.isEmpty():
        return None
    rows = with_features(known)
    inputs = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="f_vector")
    forest = RandomForestClassifier(
        featuresCol="f_vector", labelCol="f_label", probabilityCol="f_probability", rawPredictionCol="f_raw",
        predictionCol="f_prediction", numTrees=trees, maxDepth=depth, seed=11,
    )
    return Pipeline(stages=[inputs, forest]).fit(rows.withColumn("f_label", F.col("is_secret").cast("double")))


def scan_secrets(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """``doc_id, secret, before, probability`` for each secret that the model confirms.

    A secret that occurs more than once gives a row for each place.  Null and
    empty texts have none.  Columns of ``docs`` other than ``doc_id`` and
    ``text`` are ignored.  Without a model nothing is confirmed.
    """
    if model is None:
        candidates = find_candidates(docs.limit(0))
        return candidates.select("doc_id", F.col("candidate").alias("secret"), "before", F.lit(0.0).alias("probability"))
    judged = model.transform(with_features(find_candidates(docs)))
    probability = vector_to_array("f_probability")[1]
    return judged.select("doc_id", F.col("candidate").alias("secret"), "before", probability.alias("probability")).where(
        F.col("probability") >= threshold
    )
