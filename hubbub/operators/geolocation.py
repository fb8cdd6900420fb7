"""Resolve free-text profile locations to countries by country token, then city token, then address lookup.

All functions take a DataFrame with one row per distinct ``location`` and pass its other columns through, so the
cost scales with the number of distinct locations rather than the number of messages.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    posexplode_outer,
    spark_partition_id,
    when,
    xxhash64,
)

from hubbub.functions.sphere import on_globe
from hubbub.functions.text import normalize_address, tokenize_location
from hubbub.operators.nearest import RADIUS_KM, nearest_places, place_grid
from hubbub.operators.skew import lookup_join
from hubbub.sources.folders import materialize, materialize_with_metrics
from hubbub.sources.tables import (
    materialize_lookup,
    read_optional_table,
    read_table,
    decoded_bytes_agg,
    cache_decoded_bytes,
)

# Locations shorter than this are not looked up in the address directory.
MIN_ADDRESS_LENGTH = 4

# After this many lookups, assume a long-running job where it is cheaper to index the whole address directory once.
LOOKUPS_WITHOUT_INDEX = 3


def _join_gazetteer_tokens(
    locations: DataFrame, gazetteer: DataFrame, how: str
) -> DataFrame:
    tokens = locations.select(
        "*", posexplode_outer(tokenize_location("location")).alias("position", "token")
    )
    return lookup_join(
        tokens, gazetteer.select("token", "tier", "code"), ["token"], how
    )


def match_gazetteer(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add the ``token``, ``tier`` and ``country`` of the best gazetteer match: the leftmost in the lowest tier."""
    return (
        _join_gazetteer_tokens(locations, gazetteer, "left")
        .groupBy(*locations.columns)
        .agg(
            expr(
                "min(struct(tier, position, token, code)) FILTER (WHERE tier IS NOT NULL) AS entry"
            )
        )
        .selectExpr(
            *locations.columns, "entry.token", "entry.tier", "entry.code AS country"
        )
    )


def audit_gazetteer(locations: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Count the ``messages`` whose location matches each gazetteer entry.

    ``seen`` counts all matches, ``decided`` those where the entry is the best match, and ``contested`` those where
    it is the best match but another country also matched.
    """
    location_window = Window.partitionBy("location")
    matches = (
        _join_gazetteer_tokens(locations, gazetteer, "inner")
        .groupBy("location", "messages", "token", "tier", "code")
        .agg(expr("struct(tier, min(position)) AS precedence"))
        .withColumn(
            "decides", col("precedence") == F.min("precedence").over(location_window)
        )
        .withColumn(
            "disputed",
            F.min("code").over(location_window) != F.max("code").over(location_window),
        )
    )
    match_counts = matches.groupBy("token", "tier").agg(
        expr("sum(messages) AS seen"),
        expr("sum(if(decides, messages, 0)) AS decided"),
        expr("sum(if(decides AND disputed, messages, 0)) AS contested"),
    )
    return (
        gazetteer.select("token", "tier", "code")
        .distinct()
        .join(match_counts, ["token", "tier"], "left")
        .fillna(0)
    )


def select_best_points(address_points: DataFrame) -> DataFrame:
    """Return the highest-importance valid point and the number of ``candidates`` per normalised ``address``."""
    sort_key = "struct(importance IS NULL AS unrated, -importance AS lightness, address_id, lat, lon)"
    return (
        address_points.filter(on_globe())
        .groupBy(normalize_address("address").alias("address"))
        .agg(expr(f"min({sort_key}) AS best"), expr("count(*) AS candidates"))
        .filter("address <> ''")
        .select("address", "best.address_id", "best.lat", "best.lon", "candidates")
    )


def _address_lookup_key() -> Column:
    """Return the normalised address, or null if the location matched the gazetteer or is too short."""
    return when(
        expr(f"tier IS NULL AND length(location) >= {MIN_ADDRESS_LENGTH}"),
        normalize_address("location"),
    )


def geocode(
    locations: DataFrame, gazetteer: DataFrame, address_points: DataFrame
) -> DataFrame:
    """Look up the best address point for locations with no gazetteer match."""
    unmatched_locations = (
        match_gazetteer(locations, gazetteer)
        .withColumn("address", _address_lookup_key())
        .filter("address IS NOT NULL")
    )
    return unmatched_locations.join(
        select_best_points(address_points), "address", "left"
    ).selectExpr(
        *locations.columns,
        "address_id",
        "lat",
        "lon",
        "coalesce(candidates, 0) AS candidates",
    )


class Atlas:
    """Resolve locations to countries using the gazetteer and, if provided, the address directory and places.

    Initial lookups geocode only the requested addresses. Reuse one instance for the lifetime of a job.
    """

    def __init__(
        self,
        gazetteer: DataFrame,
        address_points: DataFrame | None = None,
        places: DataFrame | None = None,
        radius_km: float = RADIUS_KM,
    ):
        if (address_points is None) != (places is None):
            raise ValueError(
                "the tables address_points and places are of use only together"
            )
        self.gazetteer = gazetteer
        self.address_points = address_points
        self.places = places
        self.radius_km = radius_km
        self._lookups = 0

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> "Atlas":
        optional_tables = (
            read_optional_table(spark, data_dir, name)
            for name in ("address_points", "places")
        )
        return cls(read_table(spark, data_dir, "gazetteer"), *optional_tables)

    @cached_property
    def _grid(self) -> DataFrame:
        return materialize_lookup(place_grid(self.places, self.radius_km), lasting=True)

    def _placed(self, address_points: DataFrame) -> DataFrame:
        points = materialize(
            select_best_points(address_points).select("address", "lat", "lon")
        )
        nearest = nearest_places(
            points, self.places, "address", self.radius_km, self._grid
        )
        return nearest.selectExpr(
            "address", "country AS address_country", "true AS in_directory"
        )

    @cached_property
    def _index(self) -> DataFrame:
        return materialize(self._placed(self.address_points), lasting=True)

    def _directory_entries(self, lookup_keys: DataFrame) -> DataFrame:
        """Return one directory entry per distinct matching address in the ``key`` column of `lookup_keys`."""
        self._lookups += 1
        if self._lookups > LOOKUPS_WITHOUT_INDEX:
            keyed = self._index.withColumn("key", col("address"))
            return lookup_join(
                keyed, lookup_keys, ["key"], "left_semi", rereadable=True
            ).drop("key")
        keyed = self.address_points.withColumn("key", normalize_address("address"))
        return self._placed(
            lookup_join(keyed, lookup_keys, ["key"], "left_semi", rereadable=True)
        )

    def resolve(self, locations: DataFrame) -> DataFrame:
        """Add ``country`` and its resolution ``method``: country, city, geocoded or none."""
        return self._trace(locations).select(*locations.columns, "country", "method")

    def with_country(self, df: DataFrame) -> DataFrame:
        """Add ``country`` to rows with an ``id`` and a ``location``. Reads `df` twice, so consider persisting it."""
        locations = df.select("location").filter("location IS NOT NULL").distinct()
        lookup = materialize_lookup(
            self.resolve(locations)
            .filter("country IS NOT NULL")
            .select("location", "country")
        )
        salt = xxhash64("id", spark_partition_id())
        return lookup_join(df, lookup, ["location"], "left", salt, rereadable=True)

    def unresolved(self, locations: DataFrame) -> DataFrame:
        """Return unresolved addresses with their ``messages`` count, most common spelling and failure reason."""
        return (
            self._trace(locations)
            .filter("country IS NULL AND address <> ''")
            .groupBy("address")
            .agg(
                expr("count(*) AS spellings"),
                expr("sum(messages) AS messages"),
                expr("min(struct(-messages AS rarity, location)).location AS example"),
                expr("if(any(in_directory), 'no_country', 'no_address') AS reason"),
            )
        )

    def _trace(self, locations: DataFrame) -> DataFrame:
        matched = match_gazetteer(locations, self.gazetteer).withColumn(
            "address", _address_lookup_key()
        )
        if self.address_points is None:
            enriched = matched.selectExpr(
                "*", "string(NULL) AS address_country", "false AS in_directory"
            )
        else:
            matched, metrics = materialize_with_metrics(
                matched, addresses=decoded_bytes_agg(matched.select("address"))
            )
            lookup_keys = cache_decoded_bytes(
                matched.selectExpr("address AS key").dropna(), metrics["addresses"]
            )
            entries = materialize_lookup(self._directory_entries(lookup_keys))
            enriched = lookup_join(
                matched, entries, ["address"], "left", rereadable=True
            )
        method_expr = """CASE
            WHEN tier = 0 THEN 'country'
            WHEN tier IS NOT NULL THEN 'city'
            WHEN address_country IS NOT NULL THEN 'geocoded'
            ELSE 'none'
        END"""
        return enriched.withColumns(
            {
                "method": expr(method_expr),
                "country": coalesce("country", "address_country"),
            }
        )
