import os

from tidewater.operators.ordinal import ordinal_by_sort
from tidewater.sources.csv import read_lines


def test_sort_ordinal_matches_brute_force_and_ignores_partitioning(spark):
    # Repeated keys, exact repeats and NULLs.
    rows = [("b", 2, "x"), ("a", 1, "y"), ("b", 1, "z"), ("a", 1, "y"), (None, 3, "n"), ("a", None, "q")]
    rows = rows * 7
    df = spark.createDataFrame(rows, "f string, n long, v string")
    expected = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0))
    for parts in (1, 3, 11):
        got = ordinal_by_sort(df.repartition(parts), ["f", "n"]).orderBy("index").collect()
        assert [r["index"] for r in got] == list(range(len(rows)))
        assert sorted((r.f or "", r.n or 0) for r in got) == sorted((r[0] or "", r[1] or 0) for r in rows)
        keys = [((r.f is not None, r.f or ""), (r.n is not None, r.n or 0)) for r in got]
        assert keys == sorted(keys)
        assert sorted(map(tuple, [(r.f, r.n, r.v) for r in got]), key=str) == sorted(expected, key=str)


def test_line_numbers_are_exact_across_many_splits(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "landing")
    os.makedirs(folder)
    expected = {}
    for k, n in (("a.txt", 500), ("b.txt", 1), ("c.txt", 1200)):
        lines = [f"{k}-{i}-" + "x" * (i % 37) for i in range(1, n + 1)]
        with open(os.path.join(folder, k), "w") as fh:
            fh.write("\n".join(lines))
        expected.update({(f"landing/{k}", i + 1): line for i, line in enumerate(lines)})
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = read_lines(spark, tmp_dir, "*.txt")
        assert lines.rdd.getNumPartitions() > 3
        got = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == expected
