"""Encoding and decoding of whole texts with a SentencePiece BPE model."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlake.llm.piece_vocabulary import PieceEncoder, PieceVocabulary

Batches = Iterator[pa.RecordBatch]
#: Rows encoded at once.
SLICE_ROWS = 250


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, so that its word cache serves all tasks of the worker."""
    return PieceEncoder(PieceVocabulary(model))


def _slices(batches: Batches) -> Batches:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def _encode(model: bytes) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for part in _slices(batches):
            ids = _encoder(model).encode([text or "" for text in part["text"].to_pylist()])
            yield pa.record_batch([part["doc_id"], pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                                  ["doc_id", "n_tokens", "ids"])

    return run


def _decode(model: bytes) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for part in _slices(batches):
            vocabulary = _encoder(model).vocabulary
            texts = [vocabulary.decode(np.frombuffer(x or b"", "<u4")) for x in part["ids"].to_pylist()]
            yield pa.record_batch([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return run


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """One row per document: ``doc_id, n_tokens, ids`` with little-endian unsigned 32-bit ids.

    ``model`` is the content of a model file (see :class:`PieceVocabulary` for
    the supported kinds).  Each text stands between the begin and end ids; a
    null or empty text has only these two.  Repeated rows and rows without a
    doc_id are encoded like any others, and other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_encode(model), "doc_id long, n_tokens long, ids binary")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded(doc_id, n_tokens, ids)`` with the column ``text`` decoded from ``ids``; null ids give an empty text."""
    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        _decode(model), "doc_id long, n_tokens long, ids binary, text string")
