"""Language identification with error-correcting output codes.

Every language has a codeword of bits.  One binary classifier per bit, a
logistic regression over hashed character trigrams, predicts that bit for a
text.  Decoding picks the codeword with the least weighted logistic loss over
all bits, so a few wrong bits are outvoted; a small lead over the second best
codeword flags the text as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import Batches, slices

FEATURES = 1 << 13
TRAINING_TEXTS = 400  # most training texts per language
PREDICTED_TOGETHER = 64
AMBIGUOUS_LEAD = 0.2
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
#: ASCII characters other than letters count as spaces.
_LETTERS_ONLY = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def trigram_features(text: str) -> np.ndarray:
    """Square roots of the trigram counts of the whole text, scaled to length 1."""
    data = f" {text.lower()} ".encode("utf-8", "surrogatepass").translate(_LETTERS_ONLY)
    b = np.frombuffer(data, np.uint8).astype(np.uint32)
    grams = b[:-2] | b[1:-1] << 8 | b[2:] << 16
    grams = grams[grams != 0x202020]
    bins = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURES.bit_length() + 1)
    x = np.sqrt(np.bincount(bins, minlength=FEATURES)).astype(np.float32)
    return x / max(np.linalg.norm(x), 1e-9)


def codewords(classes: int) -> np.ndarray:
    """A matrix of -1 and 1, a row per class.

    Up to five classes get all distinct two-way splits; more get the best
    separated of several random matrices.
    """
    if classes <= 5:
        splits = [[1 if c == 0 or s >> (c - 1) & 1 else -1 for c in range(classes)] for s in range(max(2 ** (classes - 1) - 1, 1))]
        return np.array(splits, np.float32).T
    rng = np.random.default_rng(classes)
    made = [rng.choice([-1, 1], (classes, math.ceil(10 * math.log2(classes)))) for _ in range(50)]
    distance = [np.min((m.shape[1] - m @ m.T)[~np.eye(classes, dtype=bool)]) for m in made]
    return made[int(np.argmax(distance))].astype(np.float32)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best class of each row of features, and the probabilities of all classes."""
        bits = x @ self.weights + self.bias
        loss = np.logaddexp(0, -bits[:, None, :] * self.codes[None]) @ self.trust
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return loss.argmin(axis=1), chance / chance.sum(axis=1, keepdims=True)


def fit(x: np.ndarray, languages: list[str], steps: int = 150, rate: float = 20.0, decay: float = 1e-4) -> LanguageModel:
    """Train all bit classifiers at once by gradient descent with momentum; classes weigh alike."""
    names = sorted(set(languages))
    y = np.array([names.index(v) for v in languages])
    codes = codewords(len(names))
    goal = codes[y]
    share = (1 / np.bincount(y)[y] / len(names)).astype(np.float32)[:, None]
    weights, bias = np.zeros((FEATURES, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    speed_w, speed_b = np.zeros_like(weights), np.zeros_like(bias)
    for _ in range(steps):
        slope = -goal * share / (1 + np.exp(np.clip(goal * (x @ weights + bias), -30, 30)))
        speed_w = 0.9 * speed_w - rate * (x.T @ slope + decay * weights)
        speed_b = 0.9 * speed_b - 0.1 * rate * slope.sum(axis=0)
        weights, bias = weights + speed_w, bias + speed_b
    right = ((x @ weights + bias) * goal > 0).T @ share[:, 0]
    return LanguageModel(names, codes, weights, bias, right)


def _features(batches: Batches) -> Batches:
    for batch in slices(batches, 256):
        yield pd.DataFrame({"lang": batch.lang, "key": batch.key, "x": [trigram_features(t).astype(np.float16).tobytes() for t in batch.text]})


def train(documents: DataFrame, per_language: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on at most ``per_language`` texts of each value of ``lang``, chosen by a hash.

    None if no row has both a language and a text with a letter.
    """
    rows = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = rows.select("lang", "text", F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)).alias("key"))
    counts = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    # A cut of the hash range that leaves slightly more than needed of each language.
    keep = F.lit(False)
    for lang, n in counts.items():
        keep = keep | ((F.col("lang") == lang) & (F.col("key") < int(min(1, (per_language + 5 * math.sqrt(per_language)) / n) * (1 << 40))))
    sample = rows.where(keep).mapInPandas(_features, "lang string, key long, x binary").toPandas()
    sample = sample.sort_values(["lang", "key"]).groupby("lang").head(per_language)
    return fit(np.stack([np.frombuffer(x, np.float16) for x in sample.x]).astype(np.float32), sample.lang.tolist())


def _predict(shared, columns: list[str]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        model = shared.value
        # Decoded as a whole each time, so that an answer can't depend on how many texts are left for the last slice.
        features = np.zeros((PREDICTED_TOGETHER, FEATURES), np.float32)
        for batch in slices(batches, PREDICTED_TOGETHER):
            out = batch[columns].copy()
            known = [model is not None and t is not None and bool(_LETTER.search(t)) for t in batch.text]
            out["lang_pred"], out["score"], out["ambiguous"] = UNDETERMINED, 0.0, True
            if any(known):
                for row, text in zip(features, batch.text[known]):
                    row[:] = trigram_features(text)
                best, chance = (found[: sum(known)] for found in model.decode(features))
                ranked = np.sort(chance, axis=1)
                lead = ranked[:, -1] - (ranked[:, -2] if chance.shape[1] > 1 else 0)
                out.loc[known, "lang_pred"] = np.array(model.languages, object)[best]
                out.loc[known, "score"] = ranked[:, -1].astype(float)
                out.loc[known, "ambiguous"] = lead < AMBIGUOUS_LEAD
            yield out

    return run


def identify(documents: DataFrame, model: LanguageModel | None, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each document with ``lang_pred, score, ambiguous``.

    Only the whole text is read for a prediction.  Texts that are null or have
    no letter, and all texts without a model, are ``und`` with score 0 and
    count as ambiguous.  Repeated rows get equal answers, and an empty table
    gives an empty result.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in keep if c != "text"]
    types = {f.name: f.dataType.simpleString() for f in documents.schema}
    schema = "".join(f"`{c}` {types[c]}, " for c in keep) + "lang_pred string, score double, ambiguous boolean"
    return documents.select(*columns, "text").mapInPandas(_predict(shared, keep), schema)


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is in the fold that training never sees (by a checksum of its id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))
