"""Queries that geolocate the authors of feed posts from their profile locations."""

from pyspark.sql import DataFrame, SparkSession

from hubbub.operators import geolocation, spelling
from hubbub.operators.geolocation import Atlas
from hubbub.operators.messages import count_messages_by_location
from hubbub.operators.nearest import nearest_places
from hubbub.sources.folders import make_unique_path, write_and_read
from hubbub.sources.tables import read_feed, read_table


def _read_location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_messages_by_location(read_feed(spark, data_dir))


def locate_by_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each profile location's country by gazetteer lookup only, preferring country tokens to city tokens."""
    return geolocation.match_gazetteer(
        _read_location_counts(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )


def geocode_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each location without a gazetteer match to its highest-ranked address point."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    points = read_table(spark, data_dir, "address_points")
    return geolocation.geocode(
        _read_location_counts(spark, data_dir).select("location"), gazetteer, points
    )


def reverse_geocode_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest place within 100 km of each address point, with its country."""
    points = read_table(spark, data_dir, "address_points")
    places = read_table(spark, data_dir, "places")
    return nearest_places(points, places, "address_id")


def resolve_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each profile location's country using the full fallback chain, and report which stage matched."""
    return Atlas.from_folder(spark, data_dir).resolve(
        _read_location_counts(spark, data_dir)
    )


def resolve_misspelt_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve countries with spelling correction as a final fallback, to show which extra locations it would match."""
    return spelling.resolve_with_corrections(
        _read_location_counts(spark, data_dir), Atlas.from_folder(spark, data_dir)
    )


def unresolved_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the addresses with no resolved country, for external geocoding."""
    unresolved = Atlas.from_folder(spark, data_dir).unresolved(
        _read_location_counts(spark, data_dir)
    )
    return write_and_read(unresolved, make_unique_path(spark, "unresolved-locations"))


def gazetteer_token_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages each gazetteer entry matches, resolves, and resolves despite conflicting location tokens."""
    return geolocation.audit_gazetteer(
        _read_location_counts(spark, data_dir), read_table(spark, data_dir, "gazetteer")
    )


def fuzzy_place_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each word of an unmatched location to the most similar gazetteer entry."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    return spelling.find_closest_entries(
        spelling.find_unmatched_words(
            _read_location_counts(spark, data_dir), gazetteer
        ),
        gazetteer,
    )


def fuzzy_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match as in `fuzzy_place_match`, but with standard Jaro similarity, which penalizes transpositions less."""
    gazetteer = read_table(spark, data_dir, "gazetteer")
    unmatched_words = spelling.find_unmatched_words(
        _read_location_counts(spark, data_dir), gazetteer
    )
    return spelling.find_closest_entries(
        unmatched_words, gazetteer, halve_transpositions=True
    )


def location_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unresolved addresses by spelling similarity so that one correction applies to a whole cluster."""
    return spelling.cluster_spelling_variants(
        Atlas.from_folder(spark, data_dir).unresolved(
            _read_location_counts(spark, data_dir)
        )
    )
