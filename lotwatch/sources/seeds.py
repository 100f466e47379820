"""Search root URLs that start every crawl (S3)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def load_seed_urls(roots: DataFrame) -> DataFrame:
    """One row per element of each JSON array of URLs: (list_id, position, url).

    The body must be a JSON array of strings; anything else fails the job.  JSON
    escapes are decoded and nothing is trimmed.
    """
    shape = F.schema_of_variant(F.parse_json("body"))
    checked = roots.select(
        "list_id", "body",
        F.when(shape.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.lit(True))
         .otherwise(F.raise_error(F.concat(F.lit("search root list is not a JSON array of strings: "),
                                           F.col("list_id").cast("string")))).alias("_ok"))
    urls = checked.where("_ok").select("list_id", F.posexplode(F.from_json("body", "array<string>")))
    return urls.select("list_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("col").alias("url"))


# The same result stated in SQL (DuckDB): the array elements with their 1-based position.
LOAD_SEED_URLS_SQL = """
SELECT list_id, CAST(u.pos AS INTEGER) AS position, u.url
FROM search_roots,
     LATERAL (SELECT unnest(CAST(json(body) AS VARCHAR[])) AS url,
                     generate_subscripts(CAST(json(body) AS VARCHAR[]), 1) AS pos) u
"""


def read_seed_file(spark, path: str) -> DataFrame:
    """Search roots from JSON files, each holding one array of URLs; the list id
    is the file's position in path order (1-based)."""
    from pyspark.sql import Window

    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("_file"), F.col("value").alias("body"))
    roots = files.select(F.row_number().over(Window.orderBy("_file")).cast("bigint").alias("list_id"), "body")
    return load_seed_urls(roots)
