"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over the lower-cased UTF-8 bytes of
fixed-length windows.  The largest response of each filter feeds a softmax over
the languages.  The network is trained in numpy on labelled texts and then
applied to every window of every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage
from logtide.llm.samples import in_reach

UNDETERMINED = "und"
WINDOW_BYTES = 256
#: Filter widths in bytes, with FILTERS filters each.
WIDTHS = (2, 3, 4)
FILTERS = 8
#: Characters that may be letters; numbers such as fractions are among them, so ``has_letter`` looks again.
LETTER = re.compile(r"[^\W\d_]")
BLANKS = bytes.maketrans(b"\t\n\r\x00", b"    ")


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in LETTER.finditer(text))


def byte_windows(text: str) -> np.ndarray:
    """Rows of WINDOW_BYTES bytes that cover the whole text, the last one padded with spaces."""
    raw = b" " + text.encode("utf-8", "replace").lower().translate(BLANKS) + b" "
    return np.frombuffer(raw.ljust(-(-len(raw) // WINDOW_BYTES) * WINDOW_BYTES), np.uint8).reshape(-1, WINDOW_BYTES)


@dataclass
class ByteNetwork:
    """``filters[width]`` is (width, 256, FILTERS); ``output`` maps responses to languages."""

    languages: list[str]
    filters: dict[int, np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Filter responses to a byte pair at a filter's start, and to the pair two bytes on."""
        pair = lambda a, b: (a[None, :, :] + b[:, None, :]).reshape(65536, -1)
        none = np.zeros_like(self.filters[2][0])
        first = [pair(w[0], w[1]) for w in self.filters.values()]
        later = [pair(w[2], w[3] if n > 3 else none) for n, w in self.filters.items() if n > 2]
        return np.hstack(first).astype(np.float32), np.hstack(later).astype(np.float32)

    def pooled(self, windows: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """Each filter's largest response in each window."""
        first, later = tables
        columns = np.ascontiguousarray(windows.T).astype(np.uint16)
        pairs = columns[:-1] | columns[1:] << 8
        best = np.full((windows.shape[0], first.shape[1]), -np.inf, np.float32)
        for at in range(len(pairs) - 2):
            response = first[pairs[at]]
            response[:, FILTERS:] += later[pairs[at + 2]]
            np.maximum(best, response, out=best)
        return best

    def posteriors(self, pooled: np.ndarray) -> np.ndarray:
        score = np.maximum(pooled, 0) @ self.output + self.bias
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 10, batch: int = 128, rate: float = 0.01
) -> ByteNetwork:
    """Fits the network by Adam; labels are positions in ``languages``."""
    random = np.random.default_rng(7)
    filters = {n: random.normal(0, 0.3, (n, 256, FILTERS)) for n in WIDTHS}
    output = random.normal(0, 0.3, (len(WIDTHS) * FILTERS, len(languages)))
    net = ByteNetwork(languages, filters, output, np.zeros(len(languages)))
    weights = [*filters.values(), net.output, net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(epochs if len(windows) else 0):
        order = random.permutation(len(windows))
        for start in range(0, len(order), batch):
            rows = order[start : start + batch]
            own = windows[rows]
            pooled, places = [], []
            for n, w in filters.items():
                span = WINDOW_BYTES - n + 1
                response = sum(w[j][own[:, j : j + span]] for j in range(n))
                place = response.argmax(axis=1)
                places.append(place)
                pooled.append(np.take_along_axis(response, place[:, None, :], 1)[:, 0])
            pooled = np.hstack(pooled)
            error = net.posteriors(pooled)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.output.T) * (pooled > 0)
            slopes = []
            for k, (n, w) in enumerate(filters.items()):
                slope = np.zeros_like(w)
                for j in range(n):
                    seen = np.take_along_axis(own, places[k] + j, 1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), back[:, k * FILTERS : (k + 1) * FILTERS])
                slopes.append(slope)
            slopes += [np.maximum(pooled, 0).T @ error, error.sum(axis=0)]
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit_language_model(
    labelled: DataFrame, texts_per_language: int = 600, windows_per_text: int = 2, max_languages: int = 200
) -> ByteNetwork:
    """A network trained on a bounded sample of ``text`` and ``lang``.

    ``labelled`` also has ``doc_id``, which only picks the sample: the
    ``texts_per_language`` texts of each language that come first in hash order,
    and evenly spread windows of each.  A repeated ``doc_id`` gives one text.  At most
    ``max_languages`` are learnt, those with most texts, so stray labels don't matter.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    named = labelled.where("lang is not null and text is not null")
    sizes = named.groupBy("lang").agg(F.approx_count_distinct("doc_id").alias("size")).orderBy(F.desc("size"), "lang").limit(max_languages)
    early = named.select("doc_id", "lang").join(F.broadcast(sizes), "lang").where(in_reach("doc_id", texts_per_language, F.col("size")))
    early = early.select("doc_id", "lang").distinct()
    chosen = early.select("doc_id", "lang", F.row_number().over(order).alias("turn")).where(F.col("turn") <= texts_per_language)
    # the sample is bounded, so its ids can go to every task
    chosen = cut_lineage(chosen.select(F.col("doc_id").alias("picked")).distinct())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, pieces = [], []
            for text, lang in zip(batch.column("text"), batch.column("lang")):
                if has_letter(text.as_py()):
                    own = byte_windows(text.as_py())
                    for i in np.unique(np.linspace(0, len(own) - 1, windows_per_text).astype(int)):
                        langs.append(lang.as_py())
                        pieces.append(own[i].tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(pieces, pa.binary())], ["lang", "bytes"])

    sample = named.join(F.broadcast(chosen), F.col("doc_id") == F.col("picked"), "left_semi")
    sample = sample.groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("own")).select("own.text", "own.lang")
    rows = sample.mapInArrow(cut, "lang string, bytes binary").toPandas().sort_values(["lang", "bytes"])
    languages = sorted(rows["lang"].unique())
    windows = np.frombuffer(b"".join(rows["bytes"]), np.uint8).reshape(-1, WINDOW_BYTES)
    return train_network(windows, np.searchsorted(languages, rows["lang"]) if languages else np.empty(0, int), languages)


def judge_texts(
    texts: pa.Array, model: ByteNetwork, tables: tuple[np.ndarray, np.ndarray], batch_windows: int = 4096
) -> tuple[list[str], np.ndarray]:
    """Predicted language and score of each text, worked out ``batch_windows`` at a time."""
    names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    totals = np.zeros((len(texts), len(model.languages)))
    held, owners, count = [], [], 0

    def flush() -> None:
        found = model.posteriors(model.pooled(np.concatenate(held), tables))
        np.add.at(totals, np.concatenate(owners), found)
        held.clear()
        owners.clear()

    for i, text in enumerate(texts):
        if model.languages and text.is_valid and has_letter(text.as_py()):
            own = byte_windows(text.as_py())
            for start in range(0, len(own), batch_windows):
                part = own[start : start + batch_windows]
                held.append(part)
                owners.append(np.full(len(part), i))
                count += len(part)
                if count >= batch_windows:
                    flush()
                    count = 0
    if held:
        flush()
    for i in np.flatnonzero(totals.any(axis=1)):
        best = int(totals[i].argmax())
        names[i], scores[i] = model.languages[best], min(1.0, totals[i, best] / totals[i].sum())
    return names, scores


def predict_languages(docs: DataFrame, model: ByteNetwork) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``docs``.

    The windows' posteriors are averaged over the whole text.  ``score`` is the
    average of the predicted language.  A text that is null or has no letter, and
    every text if the model knows no language, gives ``und`` with score 0.  Only
    the text decides; other columns are ignored.
    """
    tables = model.tables()

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = judge_texts(batch.column("text"), model, tables)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(judged, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: ByteNetwork, min_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language, all columns unchanged.

    Texts that are ``und`` or score less than ``min_score`` go.
    """
    tables = model.tables()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = judge_texts(batch.column("text"), model, tables)
            yield batch.filter(pa.array((np.array(names, dtype=object) != UNDETERMINED) & (scores >= min_score)))

    return docs.mapInArrow(kept, docs.schema)
