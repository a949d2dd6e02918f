"""Jobs that extract place records from saved map pages, track their change history and run spatial analysis.

Jobs that operate on places use the latest successful lookup for each keyword.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.models import geography
from tallyloom.operators import places, spatial
from tallyloom.operators.keyed import split_at_cutoffs
from tallyloom.sinks.files import write_table
from tallyloom.sinks.keyed_table import KeyedTable, Keying
from tallyloom.sinks.page_table import read_pages
from tallyloom.sources.tables import read_table
from tallyloom.workspace import materialize, resolve_output_dir


def _load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.parse_lookups(read_table(spark, data_dir, "place_pages"))


def _load_current_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return places.get_current_places(_load_lookups(spark, data_dir))


def place_details(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_dir: str | None = None,
    page_table: str | None = None,
) -> DataFrame:
    """Extract coordinates, address, postcode, phone and website from each map page into the ``place_details`` table.

    A page without a place populates ``error`` instead of failing the job. If ``page_dir`` is set, pages are read from
    that directory, with one subdirectory per keyword, and undecodable files go to ``quarantine/page_files``. If
    ``page_table`` is set, they are read from the table written by ``load_saved_pages``.
    """
    folder = resolve_output_dir(spark, output_dir)
    lookups = places.parse_lookups(
        read_pages(spark, data_dir, "place", folder, page_dir, page_table)
    )
    return write_table(lookups.drop("fetched_at"), folder, "place_details")


def place_directory_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 1, 1),),
) -> DataFrame:
    """Upsert the latest successful lookup per keyword into ``place_directory``. Failures never overwrite a record.

    Pages are applied in batches, split by fetch date at ``cuts``. Failures are written to ``failed_lookups``.
    """
    folder = resolve_output_dir(spark, output_dir)
    lookups = materialize(_load_lookups(spark, data_dir))
    write_table(
        places.filter_failed_lookups(lookups).hint("rebalance"),
        folder,
        "failed_lookups",
    )
    directory_table = KeyedTable(
        spark,
        f"{folder}/place_directory",
        Keying(["key_word"], latest_by=places.FETCH_ORDER),
    )
    for batch in split_at_cutoffs(
        places.filter_successful_lookups(lookups),
        F.col("fetched_at").cast("date"),
        cuts,
    ):
        directory_table.load(batch)
    return directory_table.read()


def place_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keywords to retry because their latest lookup failed."""
    return places.find_failing_key_words(_load_lookups(spark, data_dir))


def place_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each keyword's address, phone and website."""
    return places.build_contact_history(_load_lookups(spark, data_dir))


def key_word_match_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Flag lookups where the returned place does not appear to match the keyword."""
    return geography.score_place_matches(
        read_table(spark, data_dir, "place_pages"), min_score
    )


def postcode_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize places per postcode: count, centroid, and phone and website coverage."""
    return places.summarize_by_postcode(_load_current_places(spark, data_dir))


def postcode_from_position(
    spark: SparkSession, data_dir: str, neighbours: int = 3
) -> DataFrame:
    """Predict each place's postcode from its nearest neighbours, to impute postcodes missing from addresses."""
    return geography.predict_postcodes(
        _load_current_places(spark, data_dir), neighbours
    )


def nearby_places(
    spark: SparkSession, data_dir: str, count: int = 5, within_m: int = 1000
) -> DataFrame:
    """Find each place's nearest neighbours to identify overlapping outlets."""
    points = places.to_points(_load_current_places(spark, data_dir))
    neighbours = spatial.nearest(points, points, count, within_m)
    return neighbours.withColumnsRenamed({"name": "key_word", "rank": "neighbour_rank"})


def place_duplicate_groups(
    spark: SparkSession, data_dir: str, same_phone_within_m: float = 100.0
) -> DataFrame:
    """Group keywords that resolve to the same physical place."""
    return places.find_duplicate_groups(
        _load_current_places(spark, data_dir), same_phone_within_m
    )


def place_density_clusters(
    spark: SparkSession, data_dir: str, within_m: float = 500.0, min_places: int = 4
) -> DataFrame:
    """Identify shopping districts by density-based clustering (DBSCAN) of places."""
    clusters = spatial.find_density_clusters(
        places.to_points(_load_current_places(spark, data_dir)), within_m, min_places
    )
    return clusters.withColumnsRenamed(
        {"name": "key_word", "cluster": "cluster_key_word"}
    )


def place_territories(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Cluster places into compact territories for field sales."""
    return geography.cluster_territories(_load_current_places(spark, data_dir), count)
