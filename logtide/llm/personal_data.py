"""Personal data in texts by weak supervision.

Strict patterns give base spans, which always count.  Looser patterns give
candidates, such as phone numbers without a country code, mistyped card numbers
or addresses written with ``(at)``.  Labelers vote on every span: its form, a gazetteer, words before
it, other personal data nearby, and its check digit.  Expectation-maximisation estimates how
reliable each labeler is from the votes alone, and a classifier trained on the
resulting probabilities decides about the candidates.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.llm.components import cut_lineage

KINDS = ("email", "ip", "card", "phone")
NEARBY_CHARS, CUE_CHARS = 200, 30

AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# a number's first digit only: where a run fails, its later digits fail too
IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
HIDDEN_EMAIL = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63})+")
LOCAL_PHONE = re.compile(r"[(0-9](?<![\w+.-].)[0-9]{1,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")
LONG_NUMBER = re.compile(r"[0-9](?<![\w-].)[0-9]{3}(?:[ -]?[0-9]{4}){3}(?![\w-])")

DOMAIN_ENDS = frozenset("com org net edu gov io info biz eu uk de fr es it nl pl ch at be se no dk fi pt ie us ca mx br ar au nz jp cn in ru".split())
CARD_STARTS = ("4", "51", "52", "53", "54", "55", "34", "37", "6011", "65", "35", "22", "23", "24", "25", "26", "27")
CALLING_CODES = ("+1", "+7", "+20", "+27", "+3", "+4", "+5", "+6", "+8", "+9")
CUES = {
    "email": re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|correo|kontakt|courriel)\b"),
    "ip": re.compile(r"(?i)\b(?:ip|address|host|server|client|login|from)\b"),
    "card": re.compile(r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|tarjeta|karte|carte)\b"),
    "phone": re.compile(r"(?i)\b(?:phone|tel|telephone|mobile|cell|call|fax|telefon|telefono|handy)\b"),
}
OTHER_CUES = re.compile(r"(?i)\b(?:version|release|order|invoice|isbn|issn|section|chapter|page|ref|serial|part|item)\b")


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the strict patterns, leftmost first within each kind."""
    spans, taken = [], 0
    for m in AT_DOMAIN.finditer(text):
        # the part before "@" reaches back to the last other character or match
        floor = max(taken, text.rfind("@", taken, m.start()) + 1)
        start = floor + len(text[floor : m.start()].rstrip(LOCAL_CHARS))
        if start < m.start():
            spans.append((start, "email", m.end()))
            taken = m.end()
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            spans.append((m.start(), "ip", m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            spans.append((m.start(), "card", m.end()))
    for m in PHONE.finditer(text):
        if 10 <= len(digits_of(m[0])) <= 15:
            spans.append((m.start(), "phone", m.end()))
    return spans


def loose_spans(text: str, base: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Spans of the looser patterns that overlap no base span."""
    loose = [(m.start(), "email", m.end()) for m in HIDDEN_EMAIL.finditer(text)] if "(at)" in text or "[at]" in text else []
    loose += [(m.start(), "phone", m.end()) for m in LOCAL_PHONE.finditer(text)]
    # card numbers with a wrong check digit may be misspelt, and teach what numbers look like
    loose += [(m.start(), "card", m.end()) for m in LONG_NUMBER.finditer(text)]
    taken = sorted((start, end) for start, _, end in base)
    free, ends = [], 0
    for start, kind, end in sorted(loose):
        at = bisect_left(taken, (end,))
        if start >= ends and not any(b > start for _, b in taken[max(0, at - len(KINDS)) : at]):
            free.append((start, kind, end))
            ends = end
    return free


def votes(text: str, span: tuple[int, str, int], strict: bool, near: bool) -> str:
    """One character per labeler: ``1`` for, ``0`` against, ``-`` no opinion."""
    start, kind, end = span
    own, before = text[start:end], text[max(0, start - CUE_CHARS) : start]
    if kind == "email":
        known = re.split(r"[.\s)\]]+", own)[-1].lower() in DOMAIN_ENDS
    elif kind == "ip":
        known = not own.startswith(("0.", "127.", "255."))
    elif kind == "card":
        known = own.startswith(CARD_STARTS)
    else:
        known = own.startswith(CALLING_CODES) if strict else None
    cue = True if CUES[kind].search(before) else False if OTHER_CUES.search(before) else None
    check = strict if kind == "card" else None
    form = True if strict else check
    return "".join("-" if v is None else "01"[v] for v in (form, known, cue, near or None, check))


def estimate_truth(patterns: list[str], counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that a span with each vote pattern is personal data, by expectation-maximisation.

    Spans of the strict patterns are known to be, and show how labelers vote on true ones.
    The others start even, however many strict ones there are.
    """
    says = np.array([[{"1": 1, "0": 0}.get(v, -1) for v in p] for p in patterns])
    certain = says[:, 0] == 1
    truth = 0.1 + 0.8 * np.array([(p.count("1") + 1) / (p.count("1") + p.count("0") + 2) for p in patterns])
    truth[certain] = 1
    for _ in range(rounds):
        log = np.zeros((2, len(patterns)))
        for labeler in says.T:
            for side, weight in enumerate((counts * (1 - truth), counts * truth)):
                right = weight[labeler == side].sum() + 4
                # no labeler is worse than chance
                rate = max(0.5, right / (right + weight[labeler == 1 - side].sum() + 1))
                log[side] += np.where(labeler < 0, 0, np.log(np.where(labeler == side, rate, 1 - rate)))
        truth = np.where(certain, 1, 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50))))
    return truth


def train_classifier(keys: list[tuple[str, str, int]], truth: np.ndarray, counts: np.ndarray, steps: int = 300) -> np.ndarray:
    """Probability for each ``(kind, votes, digits)`` key by logistic regression on soft labels."""
    names = [[f"{kind}", *(f"{i}{v}" for i, v in enumerate(said)), f"{kind}{digits}"] for kind, said, digits in keys]
    known = {n: i for i, n in enumerate(sorted({n for own in names for n in own}))}
    inputs = np.zeros((len(keys), len(known)))
    for row, own in zip(inputs, names):
        row[[known[n] for n in own]] = 1
    share, weights = np.sqrt(counts) / np.sqrt(counts).sum(), np.zeros(len(known))
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-inputs @ weights))
        weights -= 2.0 * (inputs.T @ (share * (guess - truth)) + 1e-4 * weights)
    return 1 / (1 + np.exp(-inputs @ weights))


def spelled(spans: list[tuple[int, str, int]]) -> str:
    """``kind:start:end`` of each span in order, comma-joined."""
    order = sorted(spans, key=lambda s: (s[0], KINDS.index(s[1]), s[2]))
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in order)


def find_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Personal data of every text.

    Returns ``doc_id``, the number of base spans per kind (``n_email, n_ip,
    n_card, n_phone``), ``base_sha256`` (digest of the base spans) and ``spans``
    (all spans), one row per input row.  Spans are written ``kind:start:end`` in
    code points with the end exclusive.  A null or empty text has none.  Other
    columns are ignored.
    """
    span = "struct<start: int, kind: string, end: int, strict: boolean, votes: string, digits: int>"
    kinds = [pa.int32(), pa.string(), pa.int32(), pa.bool_(), pa.string(), pa.int32()]
    fields = pa.list_(pa.struct(list(zip(("start", "kind", "end", "strict", "votes", "digits"), kinds))))

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                text = value.as_py() or ""
                base = base_spans(text)
                both = sorted([(s, True) for s in base] + [(s, False) for s in loose_spans(text, base)])
                starts = [s[0] for s, _ in both]
                own = []
                for i, (s, strict) in enumerate(both):
                    near = any(0 <= j < len(both) and abs(starts[j] - s[0]) <= NEARBY_CHARS for j in (i - 1, i + 1))
                    size = min(len(digits_of(text[s[0] : s[2]])), 20)
                    own.append(dict(start=s[0], kind=s[1], end=s[2], strict=strict, votes=votes(text, s, strict, near), digits=size))
                rows.append(own)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, fields)], ["doc_id", "found"])

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    found = cut_lineage(narrow.mapInArrow(voted, f"doc_id long, found array<{span}>"))
    # kinds, votes and digit counts take few values, so their counts are a small table at any size
    seen = found.select(F.inline("found")).groupBy("kind", "votes", "digits").count().orderBy("kind", "votes", "digits").collect()
    keys = [(r["kind"], r["votes"], r["digits"]) for r in seen]
    counts = np.array([r["count"] for r in seen], dtype=float)
    truth = np.zeros(len(keys))
    for kind in {k[0] for k in keys}:
        # a labeler can be right about one kind and wrong about another
        own = np.array([k[0] == kind for k in keys])
        truth[own] = estimate_truth([k[1] for k in keys if k[0] == kind], counts[own])
    accepted = {k for k, p in zip(keys, train_classifier(keys, truth, counts)) if p >= threshold} if keys else set()

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
        for batch in batches:
            numbers, digests, texts = [], [], []
            for own in batch.column("found").to_pylist():
                base = [(s["start"], s["kind"], s["end"]) for s in own if s["strict"]]
                more = [(s["start"], s["kind"], s["end"]) for s in own if not s["strict"] and (s["kind"], s["votes"], s["digits"]) in accepted]
                numbers.append([sum(s[1] == k for s in base) for k in KINDS])
                digests.append(hashlib.sha256(spelled(base).encode()).hexdigest())
                texts.append(spelled(base + more))
            columns = np.array(numbers, dtype=np.int64).reshape(-1, len(KINDS)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns), pa.array(digests, pa.string()), pa.array(texts, pa.string())], names
            )

    counted = ", ".join(f"n_{k} long" for k in KINDS)
    return found.mapInArrow(decided, f"doc_id long, {counted}, base_sha256 string, spans string")
