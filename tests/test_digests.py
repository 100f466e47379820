"""Digests that stand for wide rows."""

from lotwatch.functions.digests import row_digest


def test_digest_tells_rows_apart_as_their_values_do(spark):
    rows = [("a", None), (None, "a"), ("a", ""), ("", "a"), ("ab", "c"), ("a", "bc"), (None, None), ("", "")]
    df = spark.createDataFrame(rows * 2, "x string, y string")
    assert df.select(*row_digest(["x", "y"])).distinct().count() == len(rows)
