import gc
import hashlib

import pyarrow as pa
import pytest
import sentencepiece

from tidemark.llm.pieces import PieceEncoder, decode_pieces, document_pieces, encode_pieces
from tidemark.llm.tokenizers import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")
#: Made up to reach every kind of spacing, marker, control text and byte fallback.
ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "   a   b   ", "a\nb\n\n c", "\n", "▁", "a▁b ▁ c", "<s> </s> <unk>",
    "日本語 テキスト", "émigré́ ﬁ Ａ ①", "x" * 5000, "word " * 3000, "\t tab nbsp  thin", "🙂🙃 🙂", "\x00 nul",
]


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=MODEL)


def test_ids_and_text_equal_the_library(spark, library):
    df = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(ODD + ODD)], "key long, body string, ids string")
    got = decode_pieces(encode_pieces(df, "key", "body", MODEL), "ids", MODEL).collect()
    assert len(got) == 2 * len(ODD)
    for row in got:
        ids = library.encode((ODD + ODD)[row.key] or "", add_eos=True)
        assert row.ids == ids, row.key
        assert row.decoded == library.decode(ids)


def test_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "key long, body string")
    assert decode_pieces(encode_pieces(empty, "key", "body", MODEL), "ids", MODEL).count() == 0
    nothing = spark.createDataFrame([(1, None)], "key long, ids array<int>")
    assert decode_pieces(nothing, "ids", MODEL).first().decoded == ""


def test_documents_against_the_library(spark, data_root, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    got = document_pieces(spark, f"{data_root}/sf0.001").collect()
    assert len(got) == len(texts)
    for row in got:
        ids = library.encode(texts[row.doc_id] or "", add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_known_words_leave_no_objects_behind(library):
    encoder = PieceEncoder(MODEL)
    texts = [" ".join(f"w{i}\nx{i}" for i in range(at, at + 500)) for at in range(0, 5000, 500)]
    gc.collect()
    before = len(gc.get_objects())
    ids, starts = encoder.encode(pa.array(texts))
    gc.collect()
    assert len(gc.get_objects()) - before < 1000  # each would slow every later text down
    assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == library.encode(texts)
