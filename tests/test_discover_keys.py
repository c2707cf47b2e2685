"""Key discovery against a search through all pairs of rows."""

import os
from itertools import combinations

from tidemark.operators.keycheck import discover_keys
from tidemark.plans import marks


def all_pairs(columns, rows, widest=3):
    rows, found = list(set(rows)), []
    for size in range(1, widest + 1):
        for s in combinations(range(len(columns)), size):
            values = [tuple(r[i] for i in s) for r in rows]
            unique = len(set(values)) == len(values) and not any(None in v for v in values)
            if unique and not any(set(f) <= set(s) for f in found):
                found.append(s)
    return [tuple(columns[i] for i in s) for s in found]


def test_smallest_keys_of_small_tables(spark, scratch):
    columns = ["a", "b", "c", "d", "e"]
    grid = [(i % 4, i // 4, str(i % 2), f"x{i}" if i else None, "k ") for i in range(16)]
    tables = [grid, grid + grid[:3], grid + [(0, 0, "7", "y", "k")], [(1, 1, "1", "1", "1")] * 2, []]
    for n, rows in enumerate(tables):
        df = spark.createDataFrame(rows, "a int, b long, c string, d string, e string")
        for probe in (5, 5000):  # the slice that is looked at first must not change the result
            assert discover_keys(df, f"{scratch}/{n}-{probe}", probe=probe) == all_pairs(columns, rows)


def test_keys_of_all_source_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    found = {}
    for r in marks.discover_keys(spark, folder).collect():
        found.setdefault(r["table_name"], []).append((r["key_columns"], r["column_count"]))
    assert len(found) == len(marks.SOURCE_TABLES)
    for name, keys in found.items():
        df = spark.read.parquet(f"{folder}/{name}.parquet")
        rows = [tuple(bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()]
        expected = [(",".join(k), len(k)) for k in all_pairs(df.columns, rows)] or [(None, 0)]
        assert sorted(keys, key=str) == sorted(expected, key=str), name
