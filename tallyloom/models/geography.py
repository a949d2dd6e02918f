"""Models for geocoded places: postcode imputation, sales territory clustering and match scoring."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.numbers import ratio, sum_or_zero
from tallyloom.functions.text import ascii_digits, words
from tallyloom.operators import spatial
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.places import to_points
from tallyloom.workspace import materialize_and_measure

# A neighbour at this distance has half the weight of one at distance zero.
_HALF_WEIGHT_DISTANCE_M = 100
_SEED = 7
# K-means stops once no centroid moves by more than this fraction of the coordinates' standard deviation.
_CONVERGENCE_TOLERANCE = 1e-5
# English and Thai words that people add to a place name when searching: sublocations, optionally followed by a
# number, and stop words that do not identify a place.
_SUBLOCATION_WORDS = (
    "entrance",
    "exit",
    "gate",
    "floor",
    "parking",
    "ทางเข้า",
    "ทางออก",
    "ประตู",
    "ชั้น",
    "ที่จอดรถ",
)
_STOP_WORDS = ("the", "main", "branch", "near", "สาขา", "ใกล้")


def predict_postcodes(places: DataFrame, num_neighbours: int) -> DataFrame:
    """Return each place's ``known_postcode`` and a distance-weighted k-NN prediction from other places with one."""
    points = to_points(places, "postcode")
    labelled_points = points.filter(F.col("postcode") != "")
    predictions = (
        spatial.nearest(points, labelled_points, num_neighbours)
        .transform(
            join_lookup,
            labelled_points.select(F.col("name").alias("neighbour"), "postcode"),
            ["neighbour"],
        )
        .groupBy("name", "postcode")
        .agg(
            F.round(
                F.sum(
                    _HALF_WEIGHT_DISTANCE_M
                    / (F.col("distance_m") + _HALF_WEIGHT_DISTANCE_M)
                ),
                12,
            ).alias("votes")
        )
        .groupBy("name")
        .agg(
            F.min_by("postcode", F.struct(-F.col("votes"), "postcode")).alias(
                "predicted_postcode"
            )
        )
    )
    return points.join(predictions, "name", "left").select(
        F.col("name").alias("key_word"),
        F.nullif("postcode", F.lit("")).alias("known_postcode"),
        "predicted_postcode",
    )


def cluster_territories(places: DataFrame, max_clusters: int) -> DataFrame:
    """Assign each place to the nearest of at most ``max_clusters`` k-means centroids, treating coordinates as planar."""
    stddev_expr = F.hypot(F.stddev_pop("latitude"), F.stddev_pop("longitude"))
    places, stddev_degrees = materialize_and_measure(
        places.select("key_word", "latitude", "longitude"), stddev_expr
    )
    centroids = []
    if stddev_degrees is not None:
        features = places.select(
            array_to_vector(F.array("latitude", "longitude")).alias("features")
        )
        model = KMeans(
            k=max_clusters,
            seed=_SEED,
            maxIter=100,
            tol=stddev_degrees * _CONVERGENCE_TOLERANCE,
        ).fit(features)
        centroids = sorted(
            {tuple(map(float, centroid)) for centroid in model.clusterCenters()}
        )

    def build_candidate(centroid: Column, index: Column) -> Column:
        return F.struct(
            F.hypot(
                F.col("latitude") - centroid[0], F.col("longitude") - centroid[1]
            ).alias("distance"),
            index.alias("territory"),
            centroid[0].alias("centre_latitude"),
            centroid[1].alias("centre_longitude"),
        )

    candidates = F.transform(
        F.lit(list(map(list, centroids))).cast("array<array<double>>"), build_candidate
    )
    return (
        places.withColumn("nearest", F.array_min(candidates))
        .select(*places.columns, "nearest.*")
        .drop("distance")
    )


def _trigrams(text: Column) -> Column:
    """Return the distinct character trigrams of a place name, ignoring sublocation and stop words.

    Numbers are kept as whole tokens because they must match exactly.
    """
    normalized = F.array_join(words(ascii_digits(text)), " ")
    noise_pattern = rf"(?<![^ ])(?:(?:{'|'.join(_SUBLOCATION_WORDS)})(?: [0-9]{{1,2}})?|{'|'.join(_STOP_WORDS)})(?![^ ])"
    cleaned = F.coalesce(
        F.nullif(F.trim(F.regexp_replace(normalized, noise_pattern, "")), F.lit("")),
        normalized,
    )
    padded = F.concat(
        F.lit(" "), F.replace(cleaned, F.lit(" "), F.lit("  ")), F.lit(" ")
    )
    trigrams = F.regexp_extract_all(
        padded, F.lit(r"(?=([^0-9][^ 0-9][^0-9]|(?<![0-9])[0-9]+))"), 1
    )
    return F.array_distinct(trigrams)


def score_place_matches(pages: DataFrame, min_score: float) -> DataFrame:
    """Return a ``match_score`` from 0 to 1 and a ``suspect`` flag for each keyword and ``place_name`` it resolved to.

    The name is parsed from the map URL. The texts are compared by IDF-weighted trigrams, and the score is the minimum
    of three metrics. The overlap coefficient detects an unrelated name. The name's coverage of the keyword, and of the
    keyword's numbers, detects a fallback to the town or the chain. The score tolerates differences in case and
    spacing, a longer official name and extra words such as 'entrance'.
    """
    encoded_name = F.regexp_extract("url", r"/place/([^/?#]+)", 1)
    place_name = F.coalesce(
        F.try_url_decode(encoded_name), F.translate(encoded_name, "+", " ")
    )
    results = (
        pages.select("key_word", place_name.alias("place_name"), "fetched_at")
        .filter(F.isnotnull("key_word") & (F.col("place_name") != ""))
        .groupBy("key_word", "place_name")
        .agg(
            F.count("*").alias("page_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    results, result_count = materialize_and_measure(results, F.count("*"))
    match_keys = ["key_word", "place_name"]
    trigrams = (
        results.select(
            *match_keys,
            _trigrams(F.col("key_word")).alias("asked"),
            _trigrams(F.col("place_name")).alias("got"),
        )
        .withColumn("piece", F.explode(F.array_union("asked", "got")))
        .withColumns(
            {side: F.array_contains(side, F.col("piece")) for side in ("asked", "got")}
        )
    )
    idf = trigrams.groupBy("piece").agg(
        F.log1p(result_count / F.count("*")).alias("rarity")
    )

    def sum_weights(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.pow("rarity", 2)))

    in_query = F.col("asked")
    in_result = F.col("got")
    is_number = F.col("piece").rlike("^[0-9]")
    overlap = ratio(
        sum_weights(in_query & in_result),
        F.least(sum_weights(in_query), sum_weights(in_result)),
    )
    query_coverage = F.sqrt(
        ratio(sum_weights(in_query & in_result), sum_weights(in_query))
    )
    number_coverage = (
        1
        + ratio(
            F.count_if(in_query & in_result & is_number),
            F.count_if(in_query & is_number),
        )
    ) / 2
    score = F.round(F.least(overlap, query_coverage, number_coverage), 6).alias(
        "match_score"
    )
    scores = join_lookup(trigrams, idf, ["piece"]).groupBy(*match_keys).agg(score)
    scored = results.join(scores, match_keys, "left").fillna({"match_score": 0.0})
    return scored.withColumn("suspect", F.col("match_score") < min_score)
