"""DuckDB SQL equivalents of the place jobs. Pages must use lowercase tags, double quotes and common HTML entities.

Distances are computed with the haversine formula over a cross join, so these queries only suit small tables.
"""

from tallyloom.plans.cancellations_sql import build_connected_components_sql

_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "''",
    "&#39;": "''",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}


def _build_attribute_sql(tag: str, item_id: str, attribute: str) -> str:
    expr = f"""regexp_extract(regexp_extract_all(page, '<{tag} [^>]*data-item-id="{item_id}"[^>]*>')[1],
                               ' {attribute}="([^"]*)"', 1)"""
    for entity, character in _HTML_ENTITIES.items():
        expr = f"replace({expr}, '{entity}', '{character}')"
    return expr


def _build_trim_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"


_LOOKUPS_SQL = rf"""
WITH labels AS (
    SELECT page_id, share_url,
           try_cast(split(split(url, '@')[2], ',')[1] AS DOUBLE) AS latitude,
           try_cast(split(split(url, '@')[2], ',')[2] AS DOUBLE) AS longitude,
           replace({_build_attribute_sql("button", "address", "aria-label")}, 'ที่อยู่: ', '') AS address_label,
           replace({_build_attribute_sql("button", 'phone:tel[^"]*', "aria-label")}, 'โทรศัพท์:', '') AS phone_label,
           {_build_attribute_sql("a", "authority", "href")} AS website
    FROM (SELECT *, regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g') AS page FROM place_pages)
), found AS (
    SELECT page_id, latitude, longitude, {_build_trim_sql("address_label")} AS address,
           regexp_extract(address, '(^| )(\p{{Nd}}{{5}})$', 2) AS postcode,
           {_build_trim_sql("replace(phone_label, ' ', '')")} AS phone, website, share_url
    FROM labels WHERE isfinite(latitude) AND isfinite(longitude) AND address_label IS NOT NULL
)
SELECT page_id, key_word,
       CASE WHEN found.page_id IS NOT NULL THEN NULL
            WHEN isfinite(labels.latitude) AND isfinite(labels.longitude) THEN 'no address'
            ELSE 'no coordinates' END AS error,
       found.* EXCLUDE (page_id), fetched_at,
       row_number() OVER (PARTITION BY key_word ORDER BY fetched_at, page_id) AS attempt
FROM place_pages JOIN labels USING (page_id) LEFT JOIN found USING (page_id)
"""
_SUCCESSFUL_LOOKUPS_SQL = (
    f"FROM ({_LOOKUPS_SQL}) WHERE error IS NULL AND key_word IS NOT NULL"
)

PLACE_DETAILS = f"SELECT * EXCLUDE (fetched_at, attempt) FROM ({_LOOKUPS_SQL})"

PLACE_DIRECTORY_UPSERT = f"""
SELECT key_word, page_id, fetched_at, latitude, longitude, address, postcode, phone, website
FROM ({_SUCCESSFUL_LOOKUPS_SQL}) QUALIFY attempt = max(attempt) OVER (PARTITION BY key_word)
"""

DAILY_LOOKUPS = f"""
SELECT fetched_at::DATE AS fetch_date, count(*) AS page_count, count(error) AS failed_pages,
       count(error) / count(*) AS failure_rate, count(*) FILTER (postcode = '') AS without_postcode,
       count(DISTINCT key_word) AS key_words
FROM ({_LOOKUPS_SQL}) GROUP BY ALL
"""

PLACE_RETRY_LIST = f"""
SELECT key_word, count(*) AS attempts, count(*) - max(if(error IS NULL, attempt, 0)) AS failures_in_row,
       max(fetched_at) AS last_attempt_at, max(fetched_at) FILTER (error IS NULL) AS last_success_at
FROM ({_LOOKUPS_SQL}) WHERE key_word IS NOT NULL GROUP BY key_word HAVING failures_in_row > 0
"""

PLACE_CHANGE_HISTORY = f"""
SELECT key_word, row_number() OVER runs::INT AS version_no, address, phone, website, count(*) AS page_count,
       min(fetched_at) AS valid_from, lead(min(fetched_at)) OVER runs AS valid_to
FROM (
    SELECT *, row_number() OVER (PARTITION BY key_word ORDER BY attempt)
            - row_number() OVER (PARTITION BY key_word, address, phone, website ORDER BY attempt) AS island
    FROM ({_SUCCESSFUL_LOOKUPS_SQL})
) GROUP BY key_word, address, phone, website, island WINDOW runs AS (PARTITION BY key_word ORDER BY min(attempt))
"""

_PLACES_CTE = f"""
places AS MATERIALIZED (FROM ({PLACE_DIRECTORY_UPSERT}) WHERE abs(latitude) <= 90 AND abs(longitude) <= 180),
pairs AS NOT MATERIALIZED (
    SELECT a.key_word, b.key_word AS other, nullif(a.address, '') = b.address AS same_address,
           nullif(a.phone, '') = b.phone AS same_phone,
           2 * 6371000 * asin(least(1, sqrt(
               sin(radians(a.latitude - b.latitude) / 2) ** 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ** 2
           ))) AS metres
    FROM places a, places b
)
"""

POSTCODE_SUMMARY = f"""
WITH {_PLACES_CTE}
SELECT translate(postcode, '๐๑๒๓๔๕๖๗๘๙', '0123456789') AS postcode, count(*) AS places,
       count(nullif(phone, '')) AS with_phone, count(nullif(website, '')) AS with_website,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM places GROUP BY 1
"""

NEARBY_PLACES = f"""
WITH {_PLACES_CTE}
SELECT key_word, row_number() OVER (PARTITION BY key_word ORDER BY round(metres), other)::INT AS neighbour_rank,
       other AS neighbour, round(metres)::INT AS distance_m
FROM pairs WHERE other <> key_word AND round(metres) <= 1000 QUALIFY neighbour_rank <= 5
"""

_DUPLICATE_EDGES_SQL = """
SELECT key_word, other FROM pairs WHERE key_word = other OR same_address OR (same_phone AND metres <= 100)
"""

PLACE_DUPLICATE_GROUPS = f"""
WITH {_PLACES_CTE}
SELECT node AS key_word, label AS group_key_word, count(*) OVER (PARTITION BY label) AS group_size
FROM ({build_connected_components_sql(_DUPLICATE_EDGES_SQL)})
"""

PLACE_DENSITY_CLUSTERS = f"""
WITH {_PLACES_CTE}, near AS MATERIALIZED (SELECT key_word, other FROM pairs WHERE metres <= 500),
cores AS (SELECT key_word FROM near GROUP BY key_word HAVING count(*) >= 4)
SELECT key_word, count(*) >= 4 AS is_core, min(label) AS cluster_key_word FROM near
LEFT JOIN ({build_connected_components_sql("FROM near WHERE key_word IN (FROM cores) AND other IN (FROM cores)")}) ON node = other
GROUP BY key_word
"""
