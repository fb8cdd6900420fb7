"""DuckDB SQL equivalents of the `plans.geo` queries, run against views named after the input tables."""

from hubbub.plans.feed_sql import DECODED, lowercase_sql


def tokens_sql(text: str) -> str:
    return rf"regexp_extract_all({lowercase_sql(f"replace({text}, ',', '')")}, '[^\t-\r\x85\pZ]+')"


_LOCATIONS = f"""
SELECT location, count(*) AS messages, {tokens_sql("location")} AS tokens
FROM (SELECT post.user.location FROM ({DECODED}))
WHERE location IS NOT NULL
GROUP BY location
"""

_MATCHING_CTES = f"""
locations AS MATERIALIZED ({_LOCATIONS}), entries AS (
    SELECT location, position, token, tier, code
    FROM (SELECT location, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position FROM locations)
    JOIN gazetteer USING (token)
), matched AS (
    SELECT location, messages, coalesce(array_to_string(tokens, ' '), '') AS address, token, tier, code AS country
    FROM locations LEFT JOIN entries USING (location)
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY tier, position) = 1
)"""

_GEOCODING_CTES = f"""{_MATCHING_CTES}, points AS (
    SELECT * REPLACE (array_to_string({tokens_sql("address")}, ' ') AS address)
    FROM address_points
    WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
), geocoded AS (
    SELECT location, address_id, lat, lon, count(address_id) OVER (PARTITION BY location) AS candidates
    FROM matched LEFT JOIN points ON matched.address = points.address AND matched.address <> ''
    WHERE tier IS NULL AND length(location) >= 4
    QUALIFY row_number() OVER (PARTITION BY location ORDER BY importance DESC NULLS LAST, address_id) = 1
)"""

LOCATE_BY_GAZETTEER = f"WITH {_MATCHING_CTES} SELECT location, messages, token, tier, country FROM matched"

GEOCODE_ADDRESSES = f"WITH {_GEOCODING_CTES} SELECT * FROM geocoded"

REVERSE_GEOCODE_POINTS = """
WITH distances AS (
    SELECT address_id, place_id, code AS country,
           2 * 6371 * asin(least(1, sqrt(
               pow(sin(radians(p.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - a.lon) / 2), 2)
           ))) AS distance_km
    FROM address_points a JOIN places p ON p.lat BETWEEN a.lat - 1 AND a.lat + 1
    WHERE abs(a.lat) <= 90 AND abs(a.lon) <= 180 AND abs(p.lat) <= 90 AND abs(p.lon) <= 180
), nearest AS (
    FROM distances
    WHERE distance_km <= 100
    QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY round(distance_km, 9), place_id) = 1
)
SELECT address_id, place_id, distance_km, country FROM address_points LEFT JOIN nearest USING (address_id)
"""

_RESOLUTION_CTES = f"""{_GEOCODING_CTES}, resolved AS (
    SELECT location, messages, address, candidates, coalesce(matched.country, reverse.country) AS country,
           CASE WHEN tier = 0 THEN 'country' WHEN tier = 1 THEN 'city'
                WHEN reverse.country IS NOT NULL THEN 'geocoded' ELSE 'none' END AS method
    FROM matched LEFT JOIN geocoded USING (location) LEFT JOIN ({REVERSE_GEOCODE_POINTS}) reverse USING (address_id)
)"""

RESOLVE_COUNTRIES = (
    f"WITH {_RESOLUTION_CTES} SELECT location, messages, country, method FROM resolved"
)

UNRESOLVED_LOCATIONS = f"""
WITH {_RESOLUTION_CTES}
SELECT address, count(*) AS spellings, sum(messages)::BIGINT AS messages,
       first(location ORDER BY messages DESC, location) AS example,
       if(max(candidates) = 0, 'no_address', 'no_country') AS reason
FROM resolved
WHERE method = 'none' AND length(location) >= 4 AND address <> ''
GROUP BY address
"""

GAZETTEER_TOKEN_AUDIT = f"""
WITH {_MATCHING_CTES}, sightings AS (
    SELECT token, sum(messages) AS seen
    FROM (SELECT messages, unnest(list_distinct(tokens)) AS token FROM locations)
    GROUP BY token
), decisions AS (
    SELECT token, tier, sum(messages) AS decided, sum(messages) FILTER (disputed) AS contested
    FROM (
        SELECT *, EXISTS (FROM entries e WHERE e.location = m.location AND code <> country) AS disputed FROM matched m
    )
    GROUP BY token, tier
)
SELECT token, tier, code, coalesce(seen, 0)::BIGINT AS seen, coalesce(decided, 0)::BIGINT AS decided,
       coalesce(contested, 0)::BIGINT AS contested
FROM (SELECT DISTINCT * FROM gazetteer) LEFT JOIN sightings USING (token) LEFT JOIN decisions USING (token, tier)
"""
