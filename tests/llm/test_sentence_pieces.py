"""Piece ids against those of the sentencepiece library.  All texts are made up."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from chainlake.llm import queries, sentence_pieces
from chainlake.llm.piece_vocabulary import SPACE, PieceEncoder, PieceVocabulary


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=queries.piece_model())


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(queries.piece_model())


def random_texts(library, seed=3, count=3000):
    rng = random.Random(seed)
    pieces = [library.id_to_piece(i).replace(SPACE, " ") for i in range(260, library.get_piece_size())]
    alphabets = ["ab ", "the anist ", "-=*#_./ \n", "".join(map(chr, range(300))), "漢字仮名🎉▁ é"]
    for _ in range(count):
        yield "".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randrange(60)))
        yield "".join(rng.choice(alphabets[0] * 9 + alphabets[1]) for _ in range(rng.randrange(60)))
        yield "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))


def test_ids_and_decoded_texts_equal_the_library(library, vocabulary):
    spaces = [" " * n + "x" * (n % 3) + " " * (n % 7) for n in range(120)]
    texts = [*spaces, "<s>", "a" * 999, "\x00", *random_texts(library)]
    encoder = PieceEncoder(vocabulary, cache_words=500)  # small enough to be renewed many times
    for at in range(0, len(texts), 100):
        part = texts[at : at + 100]
        ids = [np.frombuffer(x, "<u4") for x in encoder.encode(part)]
        expected = library.encode(part, add_bos=True, add_eos=True)
        assert [x.tolist() for x in ids] == expected
        assert [vocabulary.decode(x) for x in ids] == [library.decode(x) for x in expected]


def test_any_ids_decode_like_the_library(library, vocabulary):
    rng = random.Random(5)
    for _ in range(5000):
        ids = [rng.choice([rng.randrange(32000), rng.randrange(300), library.piece_to_id(SPACE)]) for _ in range(rng.randrange(9))]
        assert vocabulary.decode(np.array(ids, int)) == library.decode(ids)


def test_very_long_words(library, vocabulary):
    letters = random.Random(7).choices("abcdefghijklmnopqrstuvwxyz", k=300_000)
    texts = ["".join(letters), " " * 300_000, "ab" * 150_000]
    ids = [np.frombuffer(x, "<u4").tolist() for x in PieceEncoder(vocabulary).encode(texts)]
    assert ids == library.encode(texts, add_bos=True, add_eos=True)


def test_documents_with_odd_rows(spark, library):
    rows = [(1, "two words", 5), (None, "two words", 6), (2, None, 7), (3, "", 8), (1, "two words", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    model = queries.piece_model()
    found = sentence_pieces.decode_ids(sentence_pieces.encode_texts(documents, model), model).collect()
    expected = [(i, library.encode(t or "", add_bos=True, add_eos=True), t or "") for i, t, _ in rows]
    assert [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in found] == expected
    assert all(r.n_tokens == len(r.ids) // 4 for r in found)
    assert sentence_pieces.encode_texts(documents.limit(0), model).count() == 0


def test_other_models_are_refused():
    from sentencepiece import sentencepiece_model_pb2 as model_format

    proto = model_format.ModelProto.FromString(queries.piece_model())
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        PieceVocabulary(proto.SerializeToString())
