"""SentencePiece BPE in numpy: merge rounds over flat symbol arrays.

The symbols of many words lie in one array.  In each round every word finds its
best pair and merges it wherever it occurs, leftmost first; then the array is
compacted.  Words without a pair leave it, until none is left.
"""

from __future__ import annotations

import codecs
import re

import numpy as np
from sentencepiece import sentencepiece_model_pb2 as model_format

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
BPE = 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
#: A word is the spaces before it and all that follows up to the next space.
WORD = re.compile(f"{SPACE}+[^{SPACE}]*")

codecs.register_error("replace_each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceVocabulary:
    """Pieces and merges of a SentencePiece model file's content.

    Supported are BPE models with byte fallback that leave characters as they
    are, keep all spaces and put one before the text; others raise ValueError.
    """

    def __init__(self, model: bytes) -> None:
        proto = model_format.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        if (proto.trainer_spec.model_type != BPE or not proto.trainer_spec.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces
                or proto.trainer_spec.treat_whitespace_as_suffix
                or any(p.type not in (NORMAL, UNKNOWN, CONTROL, BYTE) for p in proto.pieces)):
            raise ValueError("not a plain BPE model with byte fallback and a leading space")
        self.begin_id, self.end_id = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.byte_ids = np.zeros(256, np.int32)
        self.surfaces: list[bytes] = []
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[3:5], 16)] = i
                self.surfaces.append(bytes([int(p.piece[3:5], 16)]))
            elif p.type == CONTROL:
                self.surfaces.append(b"")
            else:
                self.surfaces.append(p.piece.replace(SPACE, " ").encode() if p.type == NORMAL
                                     else proto.trainer_spec.unk_surface.encode())
        self.opens_with_space = [p.type == NORMAL and p.piece.startswith(SPACE) for p in proto.pieces]
        self.is_control = [p.type == CONTROL for p in proto.pieces]

        #: The piece of each character, or -1.
        self.characters = np.full(0x110000, -1, np.int32)
        joined, pairs = set(), []
        for piece, i in ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
            joined.update((ord(a) << 21) + ord(b) for a, b in zip(piece, piece[1:]))
            pairs += [(ids[piece[:k]], ids[piece[k:]], i) for k in range(1, len(piece)) if piece[:k] in ids and piece[k:] in ids]
        #: Neighbouring characters that some piece holds; no merge crosses any others.
        self.joined = np.array(sorted(joined), np.int64)
        left, right, merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left << 32 | right
        order = np.argsort(keys)
        self.pairs, self.merged = keys[order], merged[order].astype(np.int32)
        scores = np.array([-p.score for p in proto.pieces], np.float32)
        #: Pieces of equal score share a rank; then the leftmost pair goes first.
        self.ranks = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        self.space_run = max((len(p) for p in ids if set(p) == {SPACE}), default=1)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; ``NO_PAIR`` where the two don't merge."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        merged = self.merged[at]
        found = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[merged], NO_PAIR), merged

    def _stops(self, symbols: np.ndarray, new: np.ndarray, picks: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Merges after which a new pair, with the symbol before or after, comes before the word's next merge."""
        before = np.where(picks > 0, symbols[picks - 1], -1)
        follows = np.flatnonzero(np.diff(picks, prepend=-9) == 2)
        before[follows] = new[follows - 1]
        after = np.where(picks + 2 < len(symbols), symbols[np.minimum(picks + 2, len(symbols) - 1)], -1)
        return (self._look_up(before, new)[0] <= rank) | (self._look_up(new, after)[0] <= rank)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all words; ``word`` is ascending and tells which word a symbol belongs to.

        Merging one pair everywhere in a word at once gives the same as one
        after the other unless a merge makes a pair of equal or better rank.
        Then the word's later merges wait for the next round.
        """
        done: list[tuple[np.ndarray, np.ndarray]] = []
        rank, merged = np.full(len(symbols), NO_PAIR, np.int32), np.zeros(len(symbols), np.int32)
        if len(symbols) > 1:
            rank[:-1], merged[:-1] = self._look_up(symbols[:-1], symbols[1:])
            rank[:-1][word[:-1] != word[1:]] = NO_PAIR
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, starts)
            lengths = np.diff(starts, append=len(word))
            if (best == NO_PAIR).any():
                over = np.repeat(best == NO_PAIR, lengths)
                done.append((word[over], symbols[over]))
                symbols, word, rank, merged = symbols[~over], word[~over], rank[~over], merged[~over]
                lengths, best = lengths[best != NO_PAIR], best[best != NO_PAIR]
                if not len(symbols):
                    break
            picks = np.flatnonzero(rank == np.repeat(best, lengths))
            run = np.flatnonzero(np.diff(picks, prepend=-9) != 1)
            picks = picks[(np.arange(len(picks)) - np.repeat(run, np.diff(run, append=len(picks)))) % 2 == 0]
            owner = word[picks]
            if len(picks) > len(best):  # some word merges more than once
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                stops = np.cumsum(self._stops(symbols, merged[picks], picks, rank[picks]))
                earlier = np.concatenate(([0], stops[:-1]))
                picks = picks[earlier == np.repeat(earlier[first], np.diff(first, append=len(picks)))]
            symbols[picks] = merged[picks]
            keep = np.ones(len(symbols), bool)
            keep[picks + 1] = False
            at = np.cumsum(keep)[picks] - 1
            symbols, word, rank, merged = symbols[keep], word[keep], rank[keep], merged[keep]
            rank[at] = NO_PAIR
            changed = np.union1d(at, at[at > 0] - 1)
            changed = changed[changed + 1 < len(symbols)]
            changed_rank, merged[changed] = self._look_up(symbols[changed], symbols[changed + 1])
            rank[changed] = np.where(word[changed] == word[changed + 1], changed_rank, NO_PAIR)
        word, symbols = (np.concatenate(x) if x else np.zeros(0, np.int32) for x in (zip(*done) if done else ((), ())))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word as little-endian unsigned 32-bit integers."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(sizes)
        cut = np.ones(len(codes), bool)
        if len(codes) > 1:
            keys = (codes[:-1] << 21) + codes[1:]
            cut[1:] = self.joined[np.minimum(np.searchsorted(self.joined, keys), len(self.joined) - 1)] != keys
            cut[(ends - sizes)[1:]] = True
            self._cut_spaces(codes, cut)
        symbols = self.characters[codes]
        unknown = symbols < 0
        symbols[unknown] = -1 - codes[unknown]  # merges with nothing, and keeps its character
        segment = np.cumsum(cut) - 1
        ids, segment = self.merge(symbols, segment)
        owner = np.repeat(np.arange(len(words)), sizes)[np.flatnonzero(cut)][segment]
        if (ids < 0).any():
            ids, owner = self._as_bytes(ids, owner)
        stored, at = ids.astype("<u4").tobytes(), (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        return [stored[a:b] for a, b in zip(at, at[1:])]

    def _cut_spaces(self, codes: np.ndarray, cut: np.ndarray) -> None:
        """Cut long runs of spaces where the longest piece of spaces ends.

        All such pieces share the last rank, so they fill up from the left, whatever follows.
        """
        space = codes == ord(SPACE)
        run = np.flatnonzero(space & ~(np.concatenate(([False], space[:-1])) & ~cut))
        ends = np.flatnonzero(space & ~(np.concatenate((space[1:], [False])) & ~np.concatenate((cut[1:], [True])))) + 1
        for a, b in zip(run[ends - run > 2 * self.space_run], ends[ends - run > 2 * self.space_run]):
            cut[a : b - self.space_run : self.space_run] = True

    def _as_bytes(self, ids: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that no piece holds by the pieces of their UTF-8 bytes."""
        unknown = np.flatnonzero(ids < 0)
        texts = [chr(-1 - i).encode() for i in ids[unknown].tolist()]
        counts = np.ones(len(ids), np.int64)
        counts[unknown] = [len(t) for t in texts]
        out = np.repeat(ids, counts)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)]
        return out, np.repeat(owner, counts)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: without control pieces and the leading space; invalid bytes become U+FFFD."""
        found = ids.tolist()
        data = b"".join(map(self.surfaces.__getitem__, found))
        first = next((i for i in found if not self.is_control[i]), None)
        if first is not None and self.opens_with_space[first]:
            data = data[1:]
        return data.decode("utf-8", "replace_each_byte")


class PieceEncoder:
    """Encodes whole texts word by word; only words not met lately are merged.

    When ``cache_words`` words are known, they become the older half of the
    cache, from which words that turn up again are taken over.
    """

    def __init__(self, vocabulary: PieceVocabulary, cache_words: int = 150_000) -> None:
        self.vocabulary = vocabulary
        self.cache_words = cache_words
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        wanted = set().union(*split)
        missing = wanted.difference(self.known)
        if len(self.known) + len(missing) > self.cache_words:
            self.known, self.older = {}, self.known
            missing = wanted
        self.known.update((w, self.older[w]) for w in missing if w in self.older)
        new = [w for w in missing if w not in self.known]
        if new:
            self.known.update(zip(new, self.vocabulary.encode_words(new)))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.vocabulary.begin_id, self.vocabulary.end_id))
        return [begin + b"".join(map(self.known.__getitem__, words)) + end for words in split]
