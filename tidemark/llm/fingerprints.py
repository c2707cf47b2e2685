"""Document fingerprints from closed syncmers of words.

A run of ``k`` words is an anchor if the smallest of its words' hashes is the
first or the last one. Whether a run is an anchor depends on its own words
alone, so an edit elsewhere in the text leaves it in place. A fingerprint keeps
all anchors with their positions. Two of them tell the share of anchors that the
texts have in common, and how many words lie in passages that both hold: there,
the same anchors follow each other at the same distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.ranges import sampled_splitters, with_range


def with_anchors(df: DataFrame, text_col: str, name: str = "anchors", k: int = 5) -> DataFrame:
    """Add the text's anchors: ``array<struct<position int, hash bigint>>``, positions counted in words.

    Words end at white space, and after 16 characters, so that text without
    spaces has anchors too. A text of fewer than ``k`` words has one anchor, an
    empty or null one has none.
    """
    words = F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(r"\S{1,16}"), F.lit(0))
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))

    def anchor(word: Column, i: Column) -> Column:
        run = [word, *[F.get("_words", i + j) for j in range(1, k)]]
        edge = F.least(run[0], run[-1]) <= F.least(*run[1:-1])
        return F.when(run[-1].isNotNull() & edge, F.struct(i.alias("position"), F.xxhash64(*run).alias("hash")))

    whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64("_words").alias("hash")))
    found = F.array_compact(F.transform("_words", anchor))
    short = F.size("_words").between(1, k - 1)
    return hashed.withColumn(name, F.when(short, whole).otherwise(found)).drop("_words")


def anchor_hashes(anchors: Column) -> Column:
    """The distinct hashes of all anchors."""
    return F.array_distinct(F.transform(anchors, lambda a: a["hash"]))


def anchor_text(anchors: Column) -> Column:
    """All anchors as text: ``position:hash``, the hash in hexadecimal, parted by spaces."""
    return F.array_join(F.transform(anchors, lambda a: F.concat_ws(":", a["position"], F.hex(a["hash"]))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Share (0 to 1) of the distinct anchor hashes of two texts that both have; 1 if both are empty."""
    either = F.size(F.array_union(a, b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise((F.size(a) + F.size(b)) / either - 1)


def anchor_steps(anchors: Column) -> Column:
    """A number for each anchor and the next one: a hash of both and of their distance, with the distance in the last 8 bits.

    It is the same wherever a passage stands in a text. Anchors of runs of
    ``k`` words are less than ``k`` words apart.
    """

    def step(a: Column, i: Column) -> Column:
        following = F.get(anchors, i + 1)
        words = following["position"] - a["position"]
        return F.shiftleft(F.xxhash64(a["hash"], words, following["hash"]), 8).bitwiseOR(words.cast("long"))

    return F.array_distinct(F.array_compact(F.transform(anchors, lambda a, i: F.when(F.get(anchors, i + 1).isNotNull(), step(a, i)))))


def shared_words(a: Column, b: Column) -> Column:
    """Words that two texts' steps have in common; a passage that a text repeats counts once."""
    return F.aggregate(F.array_intersect(a, b), F.lit(0).cast("long"), lambda n, x: n + x.bitwiseAND(F.lit(255).cast("long")))


def with_next_row(df: DataFrame, id_col: str, columns: list[str], range_rows: int = 20_000) -> DataFrame:
    """Add ``next_<column>`` from the row with the next greater id; the last row gets the first one's.

    Rows are cut into ranges of ids. Each range also gets the first row of the
    one after it, so that it needs no other. Ids must be unique numbers and not null.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = df.select(id_col, F.col(id_col).cast("double").alias("_position"), F.lit(1).alias("_one"))
    n = ids.count()
    splits = sampled_splitters(ids, "_position", "_one", n, max(parts, n // range_rows))
    starts = with_range(ids, "_position", splits).groupBy("_range").agg(F.min(id_col).alias("first")).orderBy("_range").collect()
    before = [(row["first"], starts[i - 1]["_range"]) for i, row in enumerate(starts)]
    kind = df.schema[id_col].dataType.simpleString()
    # One row per range.
    lookup = F.broadcast(df.sparkSession.createDataFrame(before, f"{id_col} {kind}, _range int"))
    own = with_range(df.withColumn("_position", F.col(id_col).cast("double")), "_position", splits).drop("_position")
    guests = df.join(lookup, id_col).withColumn("_guest", F.lit(True))
    order = Window.partitionBy("_range").orderBy("_guest", id_col)
    both = own.withColumn("_guest", F.lit(False)).unionByName(guests)
    following = both.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(~F.col("_guest")).drop("_guest", "_range")


def fingerprinted_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint all documents and, to show what an edit does, each with its second half replaced.

    The replacement comes from the start of the next document by id.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    found = with_next_row(docs, "doc_id", ["text"]).withColumn("edited", edited)
    # Anchors take more room than their text, so they are made after rows have moved.
    for text, name in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        found = with_anchors(found, text, name)
        found = found.withColumns({f"{name}_hashes": anchor_hashes(F.col(name)), f"{name}_steps": anchor_steps(F.col(name))})
    return found.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        anchor_text(F.col("own")).alias("fingerprint"), anchor_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own_hashes"), F.col("changed_hashes")).alias("near_edited"),
        likeness(F.col("own_hashes"), F.col("following_hashes")).alias("near_next"),
        shared_words(F.col("own_steps"), F.col("changed_steps")).alias("shared_words_edited"),
        shared_words(F.col("own_steps"), F.col("following_steps")).alias("shared_words_next"),
    )
