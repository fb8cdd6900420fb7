"""Load the gazetteer from JSON dictionary files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, lit, max_by, posexplode

from hubbub.functions.text import tokenize_location
from hubbub.sources.folders import exists, write_and_read

COUNTRY_TIER = 0
CITY_TIER = 1


def _read_entries(spark: SparkSession, path: str, tier: int) -> DataFrame:
    # Parse the object as a map because its keys are data. The JSON reader would create one column per key.
    token_map = from_json("value", "MAP<STRING, STRING>", {"mode": "FAILFAST"})
    entries_df = spark.read.text(path, wholetext=True).select(
        posexplode(token_map).alias("place", "token", "code")
    )
    return entries_df.withColumn("tier", lit(tier))


def read_gazetteer(
    spark: SparkSession, country_file: str, city_file: str | None = None
) -> DataFrame:
    """Read the country file and optional city file, each a JSON object mapping tokens to country codes.

    An entry is ``matchable`` if location tokenization can produce its token. A city is ``shadowed`` if its token
    is also in the country file, which takes precedence. For duplicate keys within a file, the last value is kept.
    """
    entries_df = _read_entries(spark, country_file, COUNTRY_TIER)
    if city_file and exists(spark, city_file):
        entries_df = entries_df.union(_read_entries(spark, city_file, CITY_TIER))
    return (
        entries_df.groupBy("token", "tier")
        .agg(max_by("code", "place").alias("code"))
        .withColumn("matchable", tokenize_location("token") == array("token"))
        .withColumn(
            "shadowed", col("tier") > F.min("tier").over(Window.partitionBy("token"))
        )
    )


def load_gazetteer(
    spark: SparkSession, country_file: str, city_file: str | None, table_path: str
) -> DataFrame:
    """Write the gazetteer entries to a new lookup table and return it."""
    return write_and_read(read_gazetteer(spark, country_file, city_file), table_path)
