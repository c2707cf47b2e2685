import string
from collections import defaultdict

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tidemark.llm import tokenizers
from tidemark.llm.packing import Bm25, Bm25Shard, pack_documents
from tidemark.llm.tokenizers import KnownParts, tokenizer_file

PATH = tokenizer_file("word_bpe_49k.json")


def packed(df, **how):
    """Pieces after checking that sequences have no gap and ids are the tokenizer's own."""
    texts = {r.key: r.body for r in df.collect()}
    rows = pack_documents(df, "key", "body", PATH, **how).collect()
    model, sequences, docs = Tokenizer.from_file(PATH), defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        docs[r.key].append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= how.get("window", 4096)
    assert docs.keys() == texts.keys()
    for key, parts in docs.items():
        want = [*model.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert sum((ids for _, _, ids, _ in sorted(parts)), []) == want
        assert {n for *_, n in parts} == {len(want)}
    return rows


def test_odd_texts_keep_every_token(spark):
    # Made up to reach white space of all kinds, special-token text and a document of many windows.
    odd = [None, "", " ", "A  b\n\nC", "<|endoftext|> x", "don't I'LL", "é é  Σς", "long text " * 900, "dup", "dup"]
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(odd)], "key long, body string, length int").coalesce(1)
    rows = packed(df, window=64)
    full = [r for r in rows if r.offset + r.length == 64]
    assert len({r.sequence_id for r in rows}) - len(full) <= 1


def test_windows_hold_similar_documents(spark):
    topics = ["river boat water fish", "engine wheel motor road", "violin piano opera choir"]
    df = spark.createDataFrame([(i, f"{topics[i % 3]} {topics[i % 3]} n{i}") for i in range(60)], "key long, body string")
    rows = pack_documents(df.coalesce(1), "key", "body", PATH, window=128).collect()
    sequences = defaultdict(set)
    for r in rows:
        sequences[r.sequence_id].add(r.key % 3)
    assert sum(len(s) == 1 for s in sequences.values()) >= 0.6 * len(sequences)


def test_small_shards_and_empty_table(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("doc_id key", "text body")
    packed(df, shard_tokens=20_000)
    assert pack_documents(df.limit(0), "key", "body", PATH).count() == 0


def test_similar_documents_meet_from_all_over_the_table(spark):
    topics = [" ".join(f"{a}{b}" for b in ("river", "stone", "cloud", "horse")) for a in ("red ", "old ", "cold ", "big ")]
    topics = [f"{t} {w}" for t, w in zip(topics, ["violin piano opera", "engine wheel motor", "doctor nurse clinic", "bread butter cheese"], strict=True)]
    df = spark.createDataFrame([(i, f"{topics[i % 4]} " * 4) for i in range(400)], "key long, body string").repartition(8)
    rows = pack_documents(df, "key", "body", PATH, window=256, shard_tokens=2000).collect()
    sequences = defaultdict(set)
    for r in rows:
        sequences[r.sequence_id].add(r.key % 4)
    assert sum(len(s) == 1 for s in sequences.values()) >= 0.9 * len(sequences)


def test_all_terms_and_all_documents_count():
    rng = np.random.default_rng(5)
    docs = [np.unique(rng.integers(0, 400, 60)).astype("<u4") for _ in range(300)]
    frequency = np.bincount(np.concatenate(docs), minlength=400).astype(np.float32)
    bm25 = Bm25(frequency, len(docs), sum(map(len, docs)))
    doc, term, weight = bm25.weigh(docs)
    score = np.bincount(doc, weight * np.isin(term, docs[7]), len(docs))
    index = Bm25Shard(docs, bm25)
    index.use(7)
    ranked = list(index.neighbours(7))
    assert sorted([*ranked, 7]) == np.flatnonzero(score).tolist()
    assert np.all(np.diff(score[ranked]) < 1e-4)


def test_parts_of_words_are_encoded_once_and_looked_up_together():
    asked = []

    def encode(parts):
        asked.extend(parts)
        return [[ord(c) for c in p] for p in parts]

    known = KnownParts(encode, most=3)
    for words in (["ab", "", "c", "ab"], ["c", "dé", "ab", "", "f"], [], ["f", "ab"]):
        ids, starts, lengths = known.ids(pa.array(words, pa.string()))
        assert [ids[s : s + n].tolist() for s, n in zip(starts, lengths, strict=True)] == [[ord(c) for c in w] for w in words]
    assert asked == ["ab", "", "c", "dé", "f", "f"]  # those beyond the first three are forgotten


def test_words_are_encoded_once_whatever_punctuation_follows(monkeypatch):
    asked, ids_of = [], KnownParts.ids
    monkeypatch.setattr(KnownParts, "ids", lambda self, parts: asked.extend(parts.to_pylist()) or ids_of(self, parts))
    letters = [chr(c) for c in range(0x41, 0x180) if chr(c).isalpha()]
    # Made up to put every sign after, before and inside words.
    words = [w + p + q for w in ["Straße", "ÉTÉ", "don't", "€", "x1", "é", ""] for p in string.punctuation for q in ["", "!", "s"]]
    words += [a + b for a in letters for b in ["", "?", "n\"", "T)."]]
    ids, lengths = tokenizers._encoder(PATH)(pa.array(words))
    model, ends = Tokenizer.from_file(PATH), np.cumsum(lengths)
    for word, end, length in zip(words, ends, lengths, strict=True):
        assert ids[end - length : end].tolist() == model.encode(word, add_special_tokens=False).ids, word
    assert {p for p in asked if p.lower().startswith("straße") and not p.endswith("s")} == {"straße"}
