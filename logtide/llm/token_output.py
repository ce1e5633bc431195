"""Token ids of whole texts in grammar-compressed shards.

Texts are encoded with a ready tokenizer and written in ascending document
order.  A shard holds the ids of some consecutive documents, compressed by
Re-Pair: the most frequent pairs of neighbouring symbols are replaced by new
symbols, again and again, until few pairs repeat.  The shard keeps the rules and
how many ids each symbol stands for, so that any range of ids can be decoded
without the rest.

Shards are rows of a Parquet table, which Spark can write to any store and
which appear only when their task has succeeded:

========== =================================================================
part       task that wrote the shard; parts follow each other in document order
first      ids in the part's earlier shards
symbols    size of the vocabulary; higher symbols are rules
doc_ids    documents in the shard, in order
sizes      ids of each document, with its end id
rules      little-endian uint32 pairs; rule ``i`` is symbol ``symbols + i``
lengths    little-endian uint32 ids that each rule stands for
sequence   little-endian uint16 or uint32 (``width`` bytes) symbols
========== =================================================================
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logtide.session import fresh_dir

SHARD_SCHEMA = (
    "part int, first long, symbols int, width int, doc_ids array<long>, sizes array<long>,"
    " rules binary, lengths binary, sequence binary"
)
#: Counters that pairs are first sifted with; a power of 2.
PAIR_SLOTS = 2**20
#: Rules made in a round, so that later rounds can build on them.
ROUND_RULES = 4096
#: Distinct text pieces whose ids a Python worker remembers, about 80 MB.
KNOWN_PIECES = 400_000
#: Bytes of text that are encoded together, apart from longer single texts.
GROUP_BYTES = 2_000_000
BLANK, WORD, STOP = 1, 2, 3
#: Kind of each byte: ASCII white space, ASCII letters and digits, marks that end words, and the rest.
BYTE_KINDS = bytes(
    BLANK if chr(b) in "\t\n\v\f\r " else WORD if b < 128 and chr(b).isalnum() else STOP if chr(b) in ".,;:!?" else 0
    for b in range(256)
)
#: White space outside ASCII: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WIDE_BLANK = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def piece_starts(raw: bytes) -> np.ndarray:
    """True where a byte-level tokenizer always starts a new token, whatever surrounds the place.

    That is before white space that follows other characters, after a single
    line break between other characters, and before a mark that ends a word.
    """
    kinds = np.frombuffer(bytearray(raw.translate(BYTE_KINDS)), np.uint8)
    for wide in WIDE_BLANK.finditer(raw):
        kinds[wide.start() : wide.end()] = BLANK
    blank, starts = kinds == BLANK, np.zeros(len(raw), bool)
    starts[1:] = (blank[1:] & ~blank[:-1]) | ((kinds[1:] == STOP) & (kinds[:-1] == WORD))
    breaks = np.flatnonzero(np.frombuffer(raw, np.uint8)[:-1] == ord("\n"))
    starts[breaks[starts[breaks] & ~blank[breaks + 1]] + 1] = True
    return starts


class TextEncoder:
    """Encodes texts, remembering the ids of pieces that it has seen.

    Texts for a byte-level tokenizer are cut where tokens always start, and each
    distinct piece is encoded once.  Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.size = self.tokenizer.get_vocab_size()
        settings = json.loads(tokenizer_json)
        before = settings.get("pre_tokenizer") or {}
        added = [token["content"] for token in settings.get("added_tokens") or []]
        self.by_piece = (
            settings.get("normalizer") is None
            and before == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
            and not any(re.search(r"\s|[A-Za-z0-9][.,;:!?]", content) for content in added)
        )
        # white space that could form one token with a line break before it
        self.clings = re.compile("|".join([r"\n|\s(?:\s|\Z", *map(re.escape, added)]) + ")")
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text as uint32."""
        if not self.by_piece:
            found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(e.ids, dtype=np.uint32) for e in found]
        parts = [t.encode("utf-8") for t in texts]
        raw, bounds = b"".join(parts), np.cumsum([0, *map(len, parts)])
        if not raw:
            return [np.empty(0, np.uint32) for _ in texts]
        cuts = np.append(piece_starts(raw), True)
        cuts[bounds] = True
        cuts = np.flatnonzero(cuts)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(raw)]
        pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, buffers).dictionary_encode()
        ids = self._piece_ids(pieces.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.cumsum(sizes) - sizes
        # each piece's ids, in the order of the texts
        order = pieces.indices.to_numpy()
        own = sizes[order]
        ends = np.cumsum(own)
        spelled = np.frombuffer(b"".join(ids), np.uint32)[np.arange(ends[-1]) + np.repeat(starts[order] - ends + own, own)]
        upto = np.append(0, ends)[np.searchsorted(cuts, bounds)]
        return [spelled[a:b] for a, b in zip(upto[:-1], upto[1:])]

    def _piece_ids(self, pieces: list[bytes]) -> list[bytes]:
        ids = list(map(self.known.get, pieces))
        fresh = self._encode_pieces([p for p, own in zip(pieces, ids) if own is None])
        if len(self.known) < KNOWN_PIECES:
            self.known.update(fresh)
        return [fresh[p] if own is None else own for p, own in zip(pieces, ids)]

    def _encode_pieces(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        # most pieces can share a text, one per line
        lines, rest = [], []
        for piece in pieces:
            (rest if self.clings.match(piece.decode("utf-8")) else lines).append(piece)
        groups = [lines[i : i + 50] for i in range(0, len(lines), 50)]
        breaks = self.tokenizer.encode("\n", add_special_tokens=False).ids
        texts = [b"\n".join(g).decode("utf-8") for g in groups] + [p.decode("utf-8") for p in rest]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        found = {}
        for group, e in zip(groups, encoded):
            ids = np.array(e.ids, dtype=np.uint32)
            ends = np.flatnonzero(ids == breaks[0])
            raw, starts = ids.tobytes(), [0, *(4 * ends + 4).tolist()]
            found.update(zip(group, [raw[a:b] for a, b in zip(starts, [*(4 * ends).tolist(), len(raw)])]))
        for piece, e in zip(rest, encoded[len(groups) :]):
            found[piece] = np.array(e.ids, dtype=np.uint32).tobytes()
        return found


def text_groups(texts: pa.Array) -> list[tuple[int, int]]:
    """Ranges of consecutive texts with about GROUP_BYTES each."""
    volume = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    starts = [0, *(np.flatnonzero(np.diff(volume // GROUP_BYTES)) + 1).tolist(), len(texts)]
    return list(zip(starts[:-1], starts[1:]))


@dataclass
class SharedTokenizer:
    """A tokenizer to broadcast: each Python worker builds one encoder and keeps it for the whole job."""

    tokenizer_json: str

    @cached_property
    def encoder(self) -> TextEncoder:
        return TextEncoder(self.tokenizer_json)


def pair_slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * 0x9E3779B97F4A7C1 >> 40 & (PAIR_SLOTS - 1)).astype(np.int32)


def frequent_pairs(pairs: np.ndarray, min_count: int, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bool]:
    """The most frequent pairs that occur ``min_count`` times or more.

    Returns the places where they occur, which one occurs there, the pairs, at most
    ``most``, and whether these are all such pairs.
    """
    # pairs in a slot that is rarely hit cannot be frequent and need no sorting
    slots = pair_slots(pairs)
    places = np.flatnonzero((np.bincount(slots, minlength=PAIR_SLOTS) >= min_count)[slots])
    ordered = np.sort(pairs[places])
    starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][: len(ordered)])
    counts = np.diff(np.r_[starts, len(ordered)])
    frequent, counts = ordered[starts[counts >= min_count]], counts[counts >= min_count]
    best = frequent[np.argsort(-counts, kind="stable")[:most]]
    # one pair per slot; the few others wait for the next round
    best = best[np.unique(pair_slots(best), return_index=True)[1]]
    index = np.full(PAIR_SLOTS, -1, np.int32)
    index[pair_slots(best)] = np.arange(len(best))
    found = index[slots[places]]
    places, found = places[found >= 0], found[found >= 0]
    same = best[found] == pairs[places]
    return places[same], found[same], best, len(best) == len(frequent)


def compress(ids: np.ndarray, symbols: int, limit: int, min_count: int = 16) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``sequence, rules, lengths`` of ids below ``symbols``.

    A round replaces the ROUND_RULES most frequent pairs, counted over all
    neighbours.  Rounds go on until no pair occurs ``min_count`` times or symbols
    reach ``limit``.
    """
    sequence, rules, lengths = ids.astype(np.int64), [], np.empty(0, np.int64)
    newest = 0
    while len(sequence) > 1 and symbols + len(lengths) < limit:
        # once all frequent pairs have been replaced, only pairs with new symbols can be frequent
        fresh = sequence >= newest
        asked = np.flatnonzero(fresh[:-1] | fresh[1:])
        most = min(ROUND_RULES, limit - symbols - len(lengths))
        found, which, frequent, complete = frequent_pairs(sequence[asked] << 32 | sequence[asked + 1], min_count, most)
        if not len(frequent):
            break
        places = asked[found]
        # of overlapping pairs in a row, every second one is replaced
        opens = np.r_[True, np.diff(places) > 1]
        order = np.arange(len(places))
        replaced = (order - np.maximum.accumulate(np.where(opens, order, 0))) % 2 == 0
        places = places[replaced]
        both = np.stack([frequent >> 32, frequent & 0xFFFFFFFF], axis=1)
        sizes = np.r_[np.ones(symbols, np.int64), lengths]
        named = symbols + len(lengths) + which[replaced]
        newest = symbols + len(lengths) if complete else 0
        rules.append(both)
        lengths = np.r_[lengths, sizes[both].sum(axis=1)]
        sequence[places] = named
        keep = np.ones(len(sequence), dtype=bool)
        keep[places + 1] = False
        sequence = sequence[keep]
    return sequence, np.concatenate(rules) if rules else np.empty((0, 2), np.int64), lengths


class ShardReader:
    """Decodes ranges of a shard's ids."""

    def __init__(self, symbols: int, width: int, rules: bytes, lengths: bytes, sequence: bytes):
        self.symbols = symbols
        self.sequence = np.frombuffer(sequence, f"<u{width}").astype(np.int64)
        pairs = np.frombuffer(rules, "<u4").reshape(-1, 2).astype(np.int64)
        self.sizes = np.r_[np.ones(symbols, np.int64), np.frombuffer(lengths, "<u4").astype(np.int64)]
        self.starts = np.cumsum(np.r_[0, self.sizes])
        # what each symbol stands for, one after the other: rules are opened until only ids are left
        spelled = np.arange(symbols + len(pairs))
        while (rules_left := spelled >= symbols).any():
            parts = 1 + rules_left
            places = (np.cumsum(parts) - parts)[rules_left]
            opened = pairs[spelled[rules_left] - symbols]
            spelled = np.repeat(spelled, parts)
            spelled[places], spelled[places + 1] = opened.T
        self.spelled = spelled.astype(np.uint32)
        self.ends = np.cumsum(self.sizes[self.sequence])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Ids from position ``start`` up to ``stop``."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first = int(np.searchsorted(self.ends, start, "right"))
        last = int(np.searchsorted(self.ends, stop, "left")) + 1
        own = self.sequence[first:last]
        sizes = self.sizes[own]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(self.starts[own] - ends + sizes, sizes)
        skip = start - int(self.ends[first] - self.sizes[self.sequence[first]])
        return self.spelled[places[skip : skip + stop - start]]


def write_token_shards(
    docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, shard_ids: int = 500_000
) -> None:
    """Writes the ids of all texts to new shards at ``path``, which must not exist.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Documents
    are written in ascending doc_id order, those without an id first, and
    repeated ids in the order of their texts.  ``end_id`` follows the ids of
    each document; a null or empty text gives only that.  A shard is closed
    after the document that fills ``shard_ids``.  The tokenizer file is read by
    the calling process and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(SharedTokenizer(Path(tokenizer_path).read_text(encoding="utf-8")))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker left
        encoder = shared.value.encoder
        width, limit = (2, 2**16) if encoder.size <= 60_000 else (4, encoder.size + 2**15)
        end = np.array([end_id], np.uint32)
        first, doc_ids, sizes, held, total, part = 0, [], [], [], 0, 0

        def closed() -> pa.RecordBatch:
            sequence, rules, lengths = compress(np.concatenate(held), encoder.size, limit)
            row = {
                "part": part, "first": first, "symbols": encoder.size, "width": width, "doc_ids": doc_ids, "sizes": sizes,
                "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
                "sequence": sequence.astype(f"<u{width}").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=SHARD_ARROW)

        for batch in batches:
            for start, stop in text_groups(batch.column("text")):
                own = batch.slice(start, stop - start)
                if not own.num_rows:
                    continue
                texts = [t or "" for t in own.column("text").to_pylist()]
                part = own.column("part")[0].as_py()
                for doc_id, ids in zip(own.column("doc_id").to_pylist(), encoder.encode(texts)):
                    doc_ids.append(doc_id)
                    sizes.append(len(ids) + 1)
                    held += [ids, end]
                    total += len(ids) + 1
                    if total >= shard_ids:
                        yield closed()
                        first, doc_ids, sizes, held, total = first + total, [], [], [], 0
        if doc_ids:
            yield closed()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ranged = narrow.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ranged.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(written, SHARD_SCHEMA).write.parquet(path)
    shared.destroy()  # frees the workers' encoders


SHARD_ARROW = pa.schema(
    [
        *zip(("part", "first", "symbols", "width"), (pa.int32(), pa.int64(), pa.int32(), pa.int32())),
        *((name, pa.list_(pa.int64())) for name in ("doc_ids", "sizes")),
        *((name, pa.binary()) for name in ("rules", "lengths", "sequence")),
    ]
)


def read_token_summary(spark: SparkSession, path: str) -> DataFrame:
    """Position, size and checksum of every document, decoded from the shards at ``path``.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    volume = F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda total, n: total + n))
    # one row per writing task is few enough for the calling process
    starts, before = {}, 0
    for row in shards.groupBy("part").agg(volume.alias("ids")).orderBy("part").collect():
        starts[row.part], before = before, before + row.ids

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                reader = ShardReader(row["symbols"], row["width"], row["rules"], row["lengths"], row["sequence"])
                sizes = np.array(row["sizes"], np.int64)
                ends = np.cumsum(sizes)
                raw = memoryview(reader.decode(0, int(ends[-1])).astype("<u4").tobytes())
                sums = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), sizes.tolist())]
                first = starts[row["part"]] + row["first"]
                columns = [row["doc_ids"], first + ends - sizes, sizes, sums]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return shards.mapInArrow(decoded, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_output(docs: DataFrame, tokenizer_path: str, end_id: int = 0) -> DataFrame:
    """Writes new token shards to the shared folder and summarises what they hold."""
    path = fresh_dir(docs.sparkSession, "token-shards")
    write_token_shards(docs, tokenizer_path, path, end_id)
    return read_token_summary(docs.sparkSession, path)
