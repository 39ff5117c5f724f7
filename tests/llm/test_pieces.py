from __future__ import annotations

import math
import os
import random

import pytest

from loglens.llm.pieces import PieceModel, decode_ids, encode_texts

sentencepiece = pytest.importorskip("sentencepiece")


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Made-up strings of pieces, blanks, unknown characters and long runs."""
    random.seed(11)
    parts = ["the", "ing", "Wort", " ", "  ", "\n", "\t", "é", "漢", "🙂", "▁", "0", "1", ".", ",", "==", "²", "…", "'s", "é.g"]
    return ["".join(random.choices(parts, k=random.randrange(40))) for _ in range(400)] + [" " * 40 + "x", "a" * 3000, "ab" * 500]


def test_byte_pair_ids_equal_the_librarys(model_path, texts):
    model, library = PieceModel(model_path), sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in texts:
        ids = model.encode(text).tolist()
        assert ids == library.encode(text)
        assert model.decode(ids) == library.decode(ids) == text.replace("▁", " ")


def test_unigram_paths_score_as_high_as_the_librarys(model_path, texts, tmp_path):
    from sentencepiece import sentencepiece_model_pb2

    with open(model_path, "rb") as file:
        spec = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    spec.trainer_spec.model_type = spec.trainer_spec.UNIGRAM
    for i, piece in enumerate(spec.pieces):
        if piece.type == piece.NORMAL:
            piece.score = -math.log(i + 2)
    path = tmp_path / "unigram.model"
    path.write_bytes(spec.SerializeToString())
    model, library = PieceModel(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    for text in texts:
        mine, theirs = model.encode(text).tolist(), library.encode(text)
        assert sum(spec.pieces[i].score for i in mine) == pytest.approx(sum(spec.pieces[i].score for i in theirs), rel=1e-5)
        assert model.decode(mine) == library.decode(theirs)


def test_columns(spark, model_path):
    docs = spark.createDataFrame([(1, "Some words.", "x"), (2, None, "x"), (3, "", "x")], "doc_id int, text string, piece_ids string")
    encoded = encode_texts(docs, model_path)
    assert encoded.columns == docs.columns
    rows = decode_ids(encoded, model_path).orderBy("doc_id").collect()
    assert [r.decoded for r in rows] == ["Some words.", "", ""]
    assert rows[1].piece_ids == []
    assert encode_texts(docs.limit(0), model_path).count() == 0
