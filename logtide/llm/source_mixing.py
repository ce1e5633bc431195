"""Document rates that bring a text collection to target weights.

A classifier trained on a table of labelled documents gives each text a
probability for every domain, so a text may belong partly to several.  A rate
says how often a document should be used.  The rates are the nonnegative
numbers, as close to 1 as possible, at which the expected tokens per domain meet
the targets.  They are found by projected gradient descent on the least-squares
error.  Each step needs only one sum per domain from Spark, and a document's
rate follows from its probabilities and the list of past steps.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage
from logtide.llm.samples import in_reach

#: Domains that a classifier knows at most; those with most labels count.
MAX_DOMAINS = 100
#: Bytes whose share in a text shows its form: capitals, digits, line breaks and other ASCII marks.
FORMS = (
    bytes(range(65, 91)),
    bytes(range(48, 58)),
    b"\n",
    bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in b".,"),
)


def text_measures(text: str | None) -> tuple[Counter, list[float]]:
    """Word counts, and the shares of FORMS in the text."""
    raw = (text or "").encode("utf-8", "replace")
    shares = [(len(raw) - len(raw.translate(None, form))) / max(1, len(raw)) for form in FORMS]
    return Counter(raw.lower().split()), shares


@dataclass
class DomainClassifier:
    """Softmax regression over known words and form shares."""

    domains: list[str]
    words: dict[bytes, int]
    weights: np.ndarray

    def inputs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and the number of words of each text."""
        rows, sizes = np.zeros((len(texts), len(self.words) + len(FORMS) + 1)), np.zeros(len(texts), np.int64)
        known = self.words
        for row, (i, text) in zip(rows, enumerate(texts)):
            counts, shares = text_measures(text)
            sizes[i] = counts.total()
            found = [(known[word], n) for word, n in counts.items() if word in known]
            if found:
                places, numbers = np.array(found).T
                row[places] = np.log1p(1000 * numbers / sizes[i])
            row[len(self.words) : -1] = np.sqrt(shares)
            row[-1] = 1
        return rows, sizes

    def posteriors(self, rows: np.ndarray) -> np.ndarray:
        score = rows @ self.weights
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def telling_words(known: DataFrame, sizes: dict[str, int], max_words: int) -> list[bytes]:
    """The words of ``text`` whose presence tells most about ``domain``, best first.

    ``sizes`` gives the number of texts per domain.  Words are ranked by the
    log-likelihood ratio of their texts per domain, so that words of a rare domain
    count however seldom they are.
    """
    if not sizes:
        return []

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                own = batch.slice(start, 512)
                found: dict[str, Counter] = {}
                for text, domain in zip(own.column("text"), own.column("domain").to_pylist()):
                    found.setdefault(domain, Counter()).update(set(text.as_py().encode("utf-8", "replace").lower().split()))
                for domain, texts in found.items():
                    columns = [pa.array(list(texts), pa.binary()), pa.array([domain] * len(texts), pa.string()), pa.array(list(texts.values()), pa.int64())]
                    yield pa.RecordBatch.from_arrays(columns, ["word", "domain", "texts"])

    parts = known.select("text", "domain").mapInArrow(counted, "word binary, domain string, texts long")
    inside = [F.sum(F.when(F.col("domain") == d, F.col("texts")).otherwise(0)).alias(f"n{i}") for i, d in enumerate(sizes)]
    every, score = sum(sizes.values()), F.lit(0.0)
    held = sum((F.col(f"n{i}") for i in range(len(sizes))), F.lit(0))
    for i, size in enumerate(sizes.values()):
        for seen, expected in ((F.col(f"n{i}"), held * size / every), (size - F.col(f"n{i}"), (every - held) * size / every)):
            score += F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    ranked = parts.groupBy("word").agg(*inside).select("word", F.round(score, 6).alias("score"))
    return [bytes(r.word) for r in ranked.orderBy(F.desc("score"), "word").limit(max_words).collect()]


def labelled_sample(documents: DataFrame, labels: DataFrame, texts_per_domain: int) -> DataFrame:
    """``doc_id, text, domain, weight`` of at most ``texts_per_domain`` documents of each domain.

    The ids come from ``labels`` alone, first in hash order, and are few enough to be
    sent to every task, so no other text is moved.  The weights restore the
    shares that the domains have in ``labels``.
    """
    sizes = labels.groupBy("domain").agg(F.count("*").alias("size")).orderBy(F.desc("size"), "domain").limit(MAX_DOMAINS)
    reach = labels.join(F.broadcast(sizes), "domain").where(in_reach("doc_id", texts_per_domain, F.col("size")))
    place = F.row_number().over(Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id"))
    first = reach.withColumn("place", place).where(F.col("place") <= texts_per_domain)
    chosen = cut_lineage(first.select(F.col("doc_id").alias("picked"), "domain", "size"))
    texts = documents.select("doc_id", "text").where("text is not null")
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("picked"))
    # one row per document, however often its id is repeated
    once = cut_lineage(rows.groupBy("doc_id", "domain", "size").agg(F.min("text").alias("text")))
    found = once.groupBy(F.col("domain").alias("own")).agg(F.count("*").alias("found"))
    return once.join(found, F.col("domain") == F.col("own")).select("doc_id", "text", "domain", (F.col("size") / F.col("found")).alias("weight"))


def fit_domains(
    documents: DataFrame, labels: DataFrame, texts_per_domain: int = 1500, max_words: int = 2000, steps: int = 300
) -> DomainClassifier:
    """A classifier of texts by domain, trained on a bounded sample of labelled documents.

    ``documents`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and
    ``domain``, of which the MAX_DOMAINS most frequent are learnt.  Null labels and texts are left out.
    Of several labels of one document, the last in alphabetical order counts.
    Words and weights are learnt from at most ``texts_per_domain`` texts of each
    domain; the words are those that tell the domains apart best.
    """
    known = labels.where("doc_id is not null and domain is not null").groupBy("doc_id").agg(F.max("domain").alias("domain"))
    sample = cut_lineage(labelled_sample(documents, known, texts_per_domain))
    sizes = {r.domain: r["count"] for r in sample.groupBy("domain").count().orderBy("domain").collect()}
    words, domains = telling_words(sample, sizes, max_words), list(sizes)
    model = DomainClassifier(domains, {word: i for i, word in enumerate(words)}, np.empty(0))

    def prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, _ = model.inputs(batch.column("text").to_pylist())
            packed = pa.array([r.astype(np.float32).tobytes() for r in rows], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", "domain", "weight")), packed], ["doc_id", "domain", "weight", "row"])

    narrow = sample.select(F.col("doc_id").cast("long"), "text", "domain", "weight")
    rows = narrow.mapInArrow(prepared, "doc_id long, domain string, weight double, row binary").toPandas().sort_values(["doc_id", "domain"])
    model.weights = np.zeros((len(words) + len(FORMS) + 1, max(1, len(domains))))
    if len(rows):
        inputs = np.frombuffer(b"".join(rows["row"]), np.float32).reshape(len(rows), -1).astype(float)
        wanted = np.eye(len(domains))[np.searchsorted(domains, rows["domain"])]
        share = (rows["weight"] / rows["weight"].sum()).to_numpy()[:, None]
        mean, square = np.zeros_like(model.weights), np.zeros_like(model.weights)
        for step in range(1, steps + 1):
            slope = inputs.T @ (share * (model.posteriors(inputs) - wanted)) + 1e-4 * model.weights
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            model.weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def domain_posteriors(docs: DataFrame, model: DomainClassifier) -> DataFrame:
    """``doc_id, n_tokens, posteriors`` for every row; tokens are words between white space."""

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                own = batch.slice(start, 512)
                rows, sizes = model.inputs(own.column("text").to_pylist())
                found = pa.array(model.posteriors(rows).tolist(), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([own.column("doc_id"), pa.array(sizes), found], ["doc_id", "n_tokens", "posteriors"])

    narrow = docs.select("doc_id", F.col("text").cast("string"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(judged, f"doc_id {kind}, n_tokens long, posteriors array<double>")


def rates_after(posteriors: np.ndarray, history: list[np.ndarray]) -> np.ndarray:
    """Each document's rate after the given steps, starting from 1."""
    rates = np.ones(len(posteriors))
    for step in history:
        rates = np.maximum(0, rates - posteriors @ step)
    return rates


def fit_rates(soft: DataFrame, targets: np.ndarray, tolerance: float = 0.001, max_steps: int = 60) -> list[np.ndarray]:
    """The gradient steps that bring the expected token shares to ``targets``.

    ``soft`` has ``n_tokens`` and ``posteriors``; the targets add up to 1, as
    shares of the present number of tokens.  Ends when no domain is further than
    ``tolerance`` from its target, or after ``max_steps``.
    """
    k = len(targets)

    def summed(history: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, cross, tokens = np.zeros(k), np.zeros((k, k)), 0.0
            for batch in batches:
                own = batch.column("posteriors").flatten().to_numpy().reshape(-1, k)
                size = batch.column("n_tokens").to_numpy().astype(float)
                rates = rates_after(own, history)
                total += (size * rates) @ own
                free = own * (size * (rates > 0))[:, None]
                cross += free.T @ own
                tokens += size.sum()
            yield pa.RecordBatch.from_arrays([pa.array([[*total, *cross.ravel(), tokens]], pa.list_(pa.float64()))], ["sums"])

        parts = soft.select("n_tokens", "posteriors").mapInArrow(partial, "sums array<double>")
        sums = [F.sum(F.get("sums", F.lit(i))) for i in range(k + k * k + 1)]
        found = np.array([v or 0.0 for v in parts.agg(*sums).first()])
        tokens = max(found[-1], 1.0)
        return found[:k] / tokens, found[k:-1].reshape(k, k) / tokens

    history: list[np.ndarray] = []
    for _ in range(max_steps):
        shares, cross = summed(history)
        error = shares - targets
        if np.abs(error).max() <= tolerance or not cross.any():
            break
        # the gradient is scaled by the curvature over documents that are still free to move
        history.append(np.linalg.lstsq(cross + 1e-9 * np.eye(k), error, rcond=None)[0])
    return history


def target_shares(model: DomainClassifier, targets: dict[str, float]) -> np.ndarray:
    """The wanted share of each of the model's domains."""
    wanted = np.array([targets.get(d, 0.0) for d in model.domains] or [1.0])
    return wanted / max(wanted.sum(), 1e-12)


def mixing_rates(docs: DataFrame, model: DomainClassifier, targets: dict[str, float]) -> DataFrame:
    """``doc_id, n_tokens, posteriors, rate`` for every row of ``docs``.

    ``targets`` gives the wanted weight of each domain; they are scaled to add
    up to 1, and domains that are not named get 0.  A null or empty text has no
    tokens and so does not count towards the targets, but still gets a rate.
    Other columns are ignored.
    """
    soft = cut_lineage(domain_posteriors(docs, model))
    wanted = target_shares(model, targets)
    history, k = fit_rates(soft, wanted), len(wanted)

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("posteriors").flatten().to_numpy().reshape(-1, k)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rates_after(own, history))], [*batch.schema.names, "rate"])

    kind = soft.schema["doc_id"].dataType.simpleString()
    return soft.mapInArrow(rated, f"doc_id {kind}, n_tokens long, posteriors array<double>, rate double")


def mix_documents(docs: DataFrame, model: DomainClassifier, targets: dict[str, float]) -> DataFrame:
    """The rows of ``docs``, each as often as its rate says.

    A rate of 1.2 gives one copy, and a second one for a fifth of such texts,
    picked by a hash of the text and its ``doc_id``.  Null and empty texts count as
    texts without words.  All columns are passed on.
    """
    soft = cut_lineage(domain_posteriors(docs, model).select("n_tokens", "posteriors"))
    history = fit_rates(soft, target_shares(model, targets))

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                own = batch.slice(start, 512)
                texts = own.column("text").to_pylist()
                rates = rates_after(model.posteriors(model.inputs(texts)[0]), history)
                keys = [f"{i}:{t}".encode("utf-8", "replace") for i, t in zip(own.column("doc_id").to_pylist(), texts)]
                chance = np.array([xxhash.xxh64_intdigest(k) for k in keys]) / 2.0**64
                times = np.floor(rates).astype(int) + (chance < rates % 1)
                yield own.take(pa.array(np.repeat(np.arange(len(times)), times)))

    return docs.mapInArrow(repeated, docs.schema)
