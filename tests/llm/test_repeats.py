import random

from corpus_pipeline import cut_repeats
from tidemark.llm.repeats import remove_repeats


def brute(texts, length):
    """What is left of each text, and the runs removed, by looking up every string."""
    first, result = {}, {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = bytearray(len(data))
        strings = [data[p : p + length] for p in range(len(data) - length + 1)]
        for p, s in enumerate(strings):
            if first.setdefault(s, i) < i:
                gone[p : p + length] = b"\1" * length
        runs = sum(b and not a for a, b in zip(b"\0" + bytes(gone), gone))
        result[i] = (len(data), runs, bytes(b for b, g in zip(data, gone) if not g))
    return result


def check(spark, texts, **how):
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "key long, body string, at int, part int")
    got = {r.key: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(df, "key", "body", **how).collect()}
    assert got == brute(texts, how.get("length", 50))


def test_equals_looking_up_every_string(spark):
    """Invented texts: shared passages at all places, edits, copies, periodic and multi-byte text."""
    rng = random.Random(4)
    letters = "abcdeé "
    passages = ["".join(rng.choice(letters) for _ in range(rng.choice([49, 50, 51, 90, 400]))) for _ in range(12)]
    texts = {}
    for i in range(300):
        own = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(3)]
        texts[i * 3] = own[0] + rng.choice(passages) + own[1] + rng.choice(passages)[: rng.randrange(500)] + own[2]
    texts |= {1: None, 4: "", 7: texts[0], 10: "ab" * 400, 13: "ba" * 300, 16: "x" * 2000, 19: "x" * 50, 22: "x" * 49}
    check(spark, texts, part_bytes=10_000)


def test_repeats_inside_one_text_stay_and_an_empty_table(spark):
    check(spark, {5: "0123456789" * 30, 6: "short"})
    assert remove_repeats(spark.createDataFrame([], "key long, body string"), "key", "body").count() == 0


def test_the_pipeline_drops_letters_that_a_cut_goes_through(spark):
    # Made up: "é" and "è" share their first byte, so the repeated bytes end inside a letter.
    shared = "a passage that both of these texts hold, word for word, up to caf"
    rows = [(1, shared + "é one"), (2, "Second: " + shared + "è two"), (3, "untouched \ufffd text")]
    docs = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in cut_repeats(spark, docs, "").collect()}
    assert got == {1: (rows[0][1], len(rows[0][1])), 2: ("Second:  two", 12), 3: (rows[2][1], len(rows[2][1]))}
