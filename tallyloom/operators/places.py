"""Parse keyword lookups from a map site and derive current places, contact history and duplicate groups."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions import geo
from tallyloom.functions.numbers import finite_number
from tallyloom.functions.text import ascii_digits, clean_address, clean_phone, postcode
from tallyloom.operators import spatial
from tallyloom.operators.graph import label_components
from tallyloom.operators.joins import join_lookup
from tallyloom.operators.keyed import latest_per_key
from tallyloom.operators.running import nearest_non_null, with_running_measures, total
from tallyloom.operators.web_pages import Selector, select_attributes
from tallyloom.screening import first_failure_reason
from tallyloom.workspace import materialize

# HTML selectors for the contact details on a map page.
CONTACT_SELECTORS = {
    "address": Selector("button", "aria-label", having=("data-item-id", "address")),
    "phone": Selector(
        "button", "aria-label", having=("data-item-id", "phone:tel"), prefix=True
    ),
    "website": Selector("a", "href", having=("data-item-id", "authority")),
}
FETCH_ORDER = ["fetched_at", "page_id"]
PLACE_COLUMNS = ["latitude", "longitude", "address", "postcode", "phone", "website"]


def parse_url_coordinates(url: Column) -> dict[str, Column]:
    """Parse ``latitude`` and ``longitude`` from the first two comma-separated fields after a map URL's first ``@``."""
    coordinates = F.split_part(url, F.lit("@"), F.lit(2))
    return {
        name: finite_number(F.split_part(coordinates, F.lit(","), F.lit(part_number)))
        for part_number, name in enumerate(("latitude", "longitude"), 1)
    }


def parse_lookups(pages_df: DataFrame) -> DataFrame:
    """Parse each saved map page into a lookup record with its page id, keyword and fetch time.

    A page without coordinates or an address gets an ``error`` and nulls in all extracted fields. Coordinates do
    not default to (0, 0), since that is a valid location. Phone and website are optional.
    """
    parsed_df = select_attributes(pages_df, CONTACT_SELECTORS).withColumns(
        {
            **parse_url_coordinates(F.col("url")),
            "address": clean_address(F.col("address")),
            "phone": clean_phone(F.col("phone")),
        }
    )
    checks = {
        "no coordinates": F.isnull("latitude") | F.isnull("longitude"),
        "no address": F.isnull("address"),
    }
    return parsed_df.withColumns(
        {"postcode": postcode(F.col("address")), "error": first_failure_reason(checks)}
    ).select(
        "page_id",
        "key_word",
        "error",
        *(
            F.when(F.isnull("error"), F.col(name)).alias(name)
            for name in (*PLACE_COLUMNS, "share_url")
        ),
        "fetched_at",
    )


def filter_successful_lookups(lookups_df: DataFrame) -> DataFrame:
    """Return the lookups that have a keyword and no error."""
    successful_df = lookups_df.filter("error IS NULL AND key_word IS NOT NULL")
    return successful_df.select("key_word", "page_id", "fetched_at", *PLACE_COLUMNS)


def filter_failed_lookups(lookups_df: DataFrame) -> DataFrame:
    """Return the failed lookups with their errors."""
    return lookups_df.filter(F.isnotnull("error")).select(
        "page_id", "key_word", "fetched_at", "error"
    )


def get_current_places(lookups_df: DataFrame) -> DataFrame:
    """Return the latest successful lookup per keyword, with postcodes normalized to ASCII digits.

    A keyword is dropped if that lookup has invalid coordinates.
    """
    latest_df = latest_per_key(
        filter_successful_lookups(lookups_df), ["key_word"], FETCH_ORDER
    )
    valid_df = latest_df.filter(
        geo.is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    return valid_df.select("key_word", *PLACE_COLUMNS).withColumn(
        "postcode", ascii_digits(F.col("postcode"))
    )


def to_points(places_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize places in the schema the spatial operators expect: ``name``, ``point`` and any ``extra_cols``."""
    point = geo.point(F.col("latitude"), F.col("longitude"))
    return materialize(
        places_df.select(
            F.col("key_word").alias("name"), point.alias("point"), *extra_cols
        )
    )


def find_failing_key_words(lookups_df: DataFrame) -> DataFrame:
    """Return keywords whose latest lookup failed, with counts of all attempts and failures since the last success."""
    attempts_df = materialize(
        lookups_df.filter(F.isnotnull("key_word")).select(
            "key_word",
            F.struct(*FETCH_ORDER).alias("attempt"),
            F.isnull("error").alias("found"),
        )
    )
    last_success = F.max(F.when(F.col("found"), F.col("attempt")))
    totals_df = attempts_df.groupBy("key_word").agg(
        F.count("*").alias("attempts"), last_success.alias("success")
    )
    return (
        attempts_df.filter(~F.col("found"))
        .transform(join_lookup, totals_df, ["key_word"])
        .filter(F.isnull("success") | (F.col("attempt") > F.col("success")))
        .groupBy("key_word", "attempts")
        .agg(
            F.count("*").alias("failures_in_row"),
            F.max("attempt.fetched_at").alias("last_attempt_at"),
            F.max("success.fetched_at").alias("last_success_at"),
        )
    )


def build_contact_history(lookups_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each keyword's contact details.

    Consecutive successful lookups with the same address, phone and website form one version.
    """
    contact = F.struct("address", "phone", "website").alias("contact")
    row_count = total(F.lit(1))
    sequenced_df = with_running_measures(
        materialize(
            filter_successful_lookups(lookups_df).select(
                "key_word", *FETCH_ORDER, contact
            )
        ),
        ["key_word"],
        FETCH_ORDER,
        before={"previous": nearest_non_null("contact"), "position": row_count},
        overall={"pages": row_count},
    )
    versions_df = with_running_measures(
        materialize(
            sequenced_df.filter(~F.col("contact").eqNullSafe(F.col("previous"))).drop(
                "previous"
            )
        ),
        ["key_word"],
        ["position"],
        before={"earlier": row_count},
        after={"next": nearest_non_null(F.struct("position", "fetched_at"))},
    )
    return versions_df.select(
        "key_word",
        (F.col("earlier") + 1).cast("int").alias("version_no"),
        "contact.*",
        (F.coalesce("next.position", "pages") - F.col("position")).alias("page_count"),
        F.col("fetched_at").alias("valid_from"),
        F.col("next.fetched_at").alias("valid_to"),
    )


def summarize_by_postcode(places_df: DataFrame) -> DataFrame:
    """Return the place count, counts with a phone and with a website, and mean coordinates per postcode."""
    return places_df.groupBy("postcode").agg(
        F.count("*").alias("places"),
        F.count_if(F.col("phone") != "").alias("with_phone"),
        F.count_if(F.col("website") != "").alias("with_website"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
    )


def find_duplicate_groups(
    places_df: DataFrame, same_phone_within_m: float
) -> DataFrame:
    """Transitively group keywords that share an address, or a phone number within ``same_phone_within_m`` metres.

    The distance limit prevents a call-centre number from merging a whole chain of shops.
    """
    points_df = to_points(places_df, "address", "phone")
    with_address_df = points_df.filter(F.col("address") != "")
    min_names_df = with_address_df.groupBy("address").agg(F.min("name").alias("first"))
    address_edges_df = join_lookup(with_address_df, min_names_df, ["address"]).select(
        "name", "first"
    )
    phone_edges_df = spatial.build_proximity_edges(
        points_df.filter(F.col("phone") != ""), same_phone_within_m, same=["phone"]
    )
    key_words_df = points_df.select(F.col("name").alias("key_word"))
    members_df = label_components(
        key_words_df,
        "key_word",
        address_edges_df.union(phone_edges_df),
        "group_key_word",
    )
    sizes_df = members_df.groupBy("group_key_word").agg(
        F.count("*").alias("group_size")
    )
    return join_lookup(members_df, sizes_df, ["group_key_word"]).select(
        "key_word", "group_key_word", "group_size"
    )
