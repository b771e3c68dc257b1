"""Tokenised documents stored as wavelet matrices, one succinct file per shard.

A shard holds the token ids of consecutive documents.  Its ids are stored as
bit planes: plane 0 has the highest bit of every id in order; each next plane
holds the next bit after a stable partition by the bit before.  With counts of
ones before every 64-bit word, ``rank`` takes constant time, so one id can be
read (:meth:`WaveletMatrix.access`), counted (:meth:`WaveletMatrix.count`) or
located (:meth:`WaveletMatrix.occurrences`) without decoding the shard.

A shard is one row of a Parquet table, written in its own file by Spark, so it
can live in any store that Spark can reach.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable, Iterator
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chainlake.llm.batches import Batches, slices
from chainlake.llm.workspace import Workspace

SHARD_TOKENS = 2_000_000
#: Planes are partitioned in blocks whose positions fit a processor's cache.
BLOCK = 1 << 16


def _split(bits: np.ndarray, zero: int, one: int) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Where a stable partition by ``bits`` puts each block: the block, positions in it and their places.

    Zeros go to the places from ``zero`` on, and ones to those from ``one`` on.
    """
    for at in range(0, len(bits), BLOCK):
        block = slice(at, at + BLOCK)
        zeros, ones = np.flatnonzero(~bits[block]), np.flatnonzero(bits[block])
        yield block, zeros, slice(zero, zero + len(zeros))
        yield block, ones, slice(one, one + len(ones))
        zero, one = zero + len(zeros), one + len(ones)


class WaveletMatrix:
    """Rank and select over a sequence of unsigned ids below ``2 ** bits``."""

    def __init__(self, planes: np.ndarray, length: int) -> None:
        self.planes = planes
        self.length = length
        ones = np.bitwise_count(planes).astype(np.int64)
        self.before = np.concatenate((np.zeros((len(planes), 1), np.int64), np.cumsum(ones, axis=1)), axis=1)
        self.zeros = length - self.before[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> WaveletMatrix:
        planes = np.zeros((bits, len(ids) // 64 + 1), np.uint64)
        for i in range(bits):
            bit = ids & ids.dtype.type(1 << (bits - 1 - i)) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[i].view(np.uint8)[: len(packed)] = packed
            below = np.empty_like(ids)
            for block, positions, places in _split(bit, 0, len(ids) - np.count_nonzero(bit)):
                below[places] = ids[block][positions]
            ids = below
        return cls(planes, len(ids))

    def to_bytes(self) -> bytes:
        return self.planes.astype("<u8").tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, bits: int, length: int) -> WaveletMatrix:
        return cls(np.frombuffer(data, "<u8").reshape(bits, -1), length)

    def rank(self, plane: int, at):
        """Ones before position ``at`` of a plane; ``at`` may be an array."""
        word, bit = np.asarray(at) >> 6, (np.asarray(at) & 63).astype(np.uint64)
        rest = self.planes[plane][word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[plane][word] + np.bitwise_count(rest)

    def access(self, at) -> np.ndarray:
        """The ids at the given positions."""
        at = np.asarray(at, np.int64)
        out = np.zeros(at.shape, np.int64)
        for i in range(len(self.planes)):
            bit = (self.planes[i][at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self.rank(i, at)
            at = np.where(bit == 1, self.zeros[i] + ones, at - ones)
            out = out << 1 | bit
        return out

    def _range(self, value: int, end: int) -> tuple[int, int]:
        start = 0
        for i in range(len(self.planes)):
            ones, to = int(self.rank(i, start)), int(self.rank(i, end))
            if value >> (len(self.planes) - 1 - i) & 1:
                start, end = int(self.zeros[i]) + ones, int(self.zeros[i]) + to
            else:
                start, end = start - ones, end - to
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often ``value`` occurs before position ``end`` (everywhere if None)."""
        start, end = self._range(value, self.length if end is None else end)
        return end - start

    def select(self, plane: int, bit: int, nth: np.ndarray) -> np.ndarray:
        """Positions of the ``nth`` (from 0) ones or zeros of a plane."""
        before = self.before[plane] if bit else np.arange(self.before.shape[1]) * 64 - self.before[plane]
        word = np.searchsorted(before, nth, side="right") - 1
        bits = np.unpackbits(self.planes[plane][word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") == bit
        return word * 64 + np.argmax(np.cumsum(bits, axis=1) == (nth - before[word] + 1)[:, None], axis=1)

    def occurrences(self, value: int) -> np.ndarray:
        """All positions of ``value`` in ascending order."""
        start, end = self._range(value, self.length)
        at = np.arange(start, end)
        for i in reversed(range(len(self.planes))):
            bit = value >> (len(self.planes) - 1 - i) & 1
            at = self.select(i, bit, at - int(self.zeros[i]) if bit else at)
        return np.sort(at)

    def decode(self) -> np.ndarray:
        """All ids in order, by undoing the partition of one plane after another."""
        ids = np.zeros(self.length, np.uint16 if len(self.planes) <= 16 else np.uint32)
        for i in reversed(range(len(self.planes))):
            bit = np.unpackbits(self.planes[i].view(np.uint8), count=self.length, bitorder="little").view(bool)
            zeros = int(self.zeros[i])
            ids[zeros:] |= ids.dtype.type(1 << (len(self.planes) - 1 - i))
            above = np.empty_like(ids)
            for block, positions, places in _split(bit, 0, zeros):
                above[block][positions] = ids[places]
            ids = above
        return ids


#: How the pre-tokenizer of lower-casing word tokenizers splits a text into pieces.
WORD_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN = "a-zªµºß-öø-ɏ"
_PIECE = re.compile(WORD_SPLIT.replace(r"\p{L}", _LATIN).replace(r"\p{N}", "0-9"))
#: Outside ASCII and Latin letters and signs, Unicode versions and normal forms can change how a text is split.
_ODD = re.compile(r"[^\t-\r -~¡-±´-¸º»¿-ɏ]")
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
#: Byte-level models write unprintable bytes as the characters from 256 on.
_BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(_UNPRINTABLE)}


def _splits_words(definition: dict) -> bool:
    """Whether the tokenizer lower-cases a text and then splits it by ``WORD_SPLIT``."""
    changes = (definition.get("normalizer") or {}).get("normalizers", [])
    steps = (definition.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return ([x["type"] for x in changes] == ["NFC", "Replace", "Lowercase"] and [x["type"] for x in steps] == ["Split", "ByteLevel"]
            and steps[0]["pattern"] == {"Regex": WORD_SPLIT} and steps[0]["invert"])


class Known(dict):
    """Computes values on first use and keeps at least the latest ``entries`` of them.

    When it is full, a new generation starts and takes over what turns up again
    from the one before.  So its memory is bounded, and common keys stay known.
    """

    def __init__(self, compute: Callable, entries: int) -> None:
        super().__init__()
        self.compute = compute
        self.entries = entries
        self.older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        if len(self) >= self.entries:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class TextEncoder:
    """Encodes whole texts in parts, looking repeated parts up.

    For tokenizers that drop white space and never join characters across it,
    the ids of a text are those of its white-space-separated words in order.
    Tokenizers that split words by ``WORD_SPLIT`` encode each piece alone, so
    Latin text is taken apart here: far fewer pieces than words are new, and
    the tokenizer needs neither to normalise nor to split them.  Words with
    other characters or special tokens stay whole.
    """

    def __init__(self, definition: str, words: int = 50_000, pieces: int = 150_000) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.splits = _splits_words(json.loads(definition))
        self.words = Known(self._encode_word, words)
        self.pieces = Known(self._encode_piece, pieces)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers, with no special tokens added."""
        if self._is_plain(text):
            return b"".join(map(self.pieces.__getitem__, _PIECE.findall(text.lower())))
        return b"".join(map(self.words.__getitem__, text.encode().split()))

    def _is_plain(self, text: str) -> bool:
        return self.splits and not _ODD.search(text) and not any(token in text for token in self.special)

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if self._is_plain(text):
            return self.encode(text)
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        """Ask the tokenizer's model alone, which takes bytes as printable characters."""
        symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        ids = [token.id for token in self.model.tokenize(symbols)]
        return pack(f"<{len(ids)}I", *ids)


def _id_type(bits: int) -> str:
    """The narrowest stored integer that holds ids of ``bits`` bits."""
    return "<u2" if bits <= 16 else "<u4"


def _encode(definition: str, end_id: int, bits: int) -> Callable[[Batches], Batches]:
    """A row per document with its ids, packed in the type of :func:`_id_type`."""

    def run(batches: Batches) -> Batches:
        encoder = TextEncoder(definition)  # for this task only: later stages need the memory of its caches
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            ids = [encoder.encode(text or "") + end for text in batch.text]
            yield pd.DataFrame({"doc_id": batch.doc_id, "n_tokens": [len(x) // 4 for x in ids],
                                "tie": [zlib.crc32(x) for x in ids],
                                "ids": [np.frombuffer(x, "<u4").astype(_id_type(bits)).tobytes() for x in ids]})

    return run


def _shard(bits: int, most: int) -> Callable[[Batches], Batches]:
    """Pack the documents of a sorted partition into shards; a longer document is a shard of its own."""

    def packed(part: int, start: int, docs: list[tuple]) -> pd.DataFrame:
        ids = np.frombuffer(b"".join(x[2] for x in docs), _id_type(bits))
        matrix = WaveletMatrix.build(ids, bits)
        return pd.DataFrame({"part": [part], "start": [start], "n_tokens": [len(ids)], "bits": [bits],
                             "doc_ids": [[x[0] for x in docs]], "lengths": [[x[1] for x in docs]],
                             "planes": [matrix.to_bytes()]})

    def run(batches: Batches) -> Batches:
        docs: list[tuple] = []
        start = size = part = 0
        for batch in batches:
            part = int(batch.part.iloc[0]) if len(batch) else part
            for doc_id, n, ids in zip(batch.doc_id.astype(object).where(batch.doc_id.notna(), None), batch.n_tokens, batch.ids):
                if docs and size + n > most:
                    yield packed(part, start, docs)
                    docs, start, size = [], start + size, 0
                docs.append((doc_id if doc_id is None else int(doc_id), n, ids))
                size += n
        if docs:
            yield packed(part, start, docs)

    return run


#: ``start`` counts the ids of the earlier shards of the same part.
SHARDS = "part int, start long, n_tokens long, bits int, doc_ids array<long>, lengths array<long>, planes binary"


def write_shards(documents: DataFrame, tokenizer_json: str, end_id: int, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Encode all documents, write them as shards in ascending doc_id order and return a reader of the files.

    ``tokenizer_json`` is the definition of a tokenizer of the tokenizers
    library.  ``end_id`` closes every document.  Null texts count as empty and
    hold the end id alone.  Rows without a doc_id come first, and rows with the
    same doc_id are ordered by their ids.  Other columns are ignored.  The
    tokenizer must drop white space (see :class:`TextEncoder`).
    """
    work = Workspace(documents.sparkSession, "token-shards")
    vocabulary = Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True)
    bits = max(vocabulary - 1, end_id, 1).bit_length()
    encoded = documents.select("doc_id", "text").mapInPandas(
        _encode(tokenizer_json, end_id, bits), "doc_id long, n_tokens long, tie long, ids binary")
    encoded = work.save("encoded", encoded)
    ordered = encoded.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    shards = ordered.withColumn("part", F.spark_partition_id()).mapInPandas(_shard(bits, shard_tokens), SHARDS)
    written = work.save("shards", shards)
    work.drop("encoded")
    return written


def _documents(batches: Batches) -> Batches:
    for batch in batches:
        for shard in batch.itertuples():
            ids = WaveletMatrix.from_bytes(shard.planes, shard.bits, shard.n_tokens).decode().astype("<u4")
            ends = np.cumsum(shard.lengths)
            starts = ends - shard.lengths
            yield pd.DataFrame({"doc_id": pd.array(shard.doc_ids, "Int64"), "start": shard.start + starts, "n_tokens": shard.lengths,
                                "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})


def read_documents(shards: DataFrame) -> DataFrame:
    """Decode shards: ``doc_id, start, n_tokens, ids`` with little-endian 32-bit ids.

    ``start`` counts the ids of all documents before it.  Only the sizes of the
    parts pass through the driver: a number for each task that wrote shards.
    """
    before, rows = 0, []
    for part, size in shards.groupBy("part").agg(F.sum("n_tokens")).orderBy("part").toLocalIterator():
        rows.append((part, before))
        before += size
    parts = shards.sparkSession.createDataFrame(rows, "part int, before long")
    placed = shards.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("start"))
    return placed.mapInPandas(_documents, "doc_id long, start long, n_tokens long, ids binary")
