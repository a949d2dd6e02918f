"""Sample labelled examples for classifier training, with a size bound that is independent of the corpus size."""

from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.workspace import materialize

# Every example counts as at least this many bytes, so the byte limit also bounds the row count.
MIN_EXAMPLE_BYTES = 256
# Number of sampling levels over which the sampling rate halves.
_LEVELS_PER_HALVING = 8


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    max_bytes_per_label: int,
    count_copies: bool = False,
) -> DataFrame:
    """Sample distinct examples (``text``, ``label``, ``weight``), up to ``max_bytes_per_label`` of text per label.

    ``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and a low-cardinality integer ``label``.
    Labels within the limit keep all their texts. The rest are sampled by text hash, and ``weight`` is the number of
    examples that each sampled row represents. Sampling uses only hashes and sizes, so only selected texts are shuffled.

    Rows with a null id, text or label are dropped, as is any single text larger than the limit. Duplicate texts yield
    one example per distinct label. With ``count_copies``, weights represent rows rather than distinct texts, and a
    text's inclusion probability grows with its copy count, so large duplicate groups are never missed. This is
    threshold sampling, from Duffield, Lund and Thorup, "Learn More, Sample Less" (2005).
    """
    hashed = documents.filter("text is not null").select(
        "doc_id", "text", F.xxhash64("text").alias("text_hash")
    )
    size = F.greatest(F.octet_length("text"), F.lit(MIN_EXAMPLE_BYTES)).alias("size")
    uniform_hash = (F.shiftrightunsigned("text_hash", 11) + 1) / 2**53
    copies = (F.count("*") if count_copies else F.lit(1)).alias("copies")
    candidates = materialize(
        hashed.select("doc_id", "text_hash", size)
        .join(labels.select("doc_id", "label").dropna().distinct(), "doc_id")
        .filter(F.col("size") <= max_bytes_per_label)
        .groupBy("text_hash", "label")
        .agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), copies)
        .withColumn(
            "level",
            F.floor(-_LEVELS_PER_HALVING * F.log2(uniform_hash / F.col("copies"))),
        )
    )

    min_level = F.lit(0)
    level_sizes = sorted(
        candidates.groupBy("label", "level").agg(F.sum("size").alias("size")).collect(),
        reverse=True,
    )
    for label, levels in groupby(level_sizes, key=lambda row: row.label):
        remaining_bytes = max_bytes_per_label
        for row in levels:
            remaining_bytes -= row.size
            if remaining_bytes < 0:
                min_level = F.when(F.col("label") == label, row.level + 1).otherwise(
                    min_level
                )
                break

    weight = F.greatest("copies", F.pow(2.0, min_level / _LEVELS_PER_HALVING)).alias(
        "weight"
    )
    sampled = candidates.filter(F.col("level") >= min_level).select(
        "doc_id", "text_hash", "label", weight
    )
    examples = hashed.join(F.broadcast(sampled), ["doc_id", "text_hash"]).select(
        "text", "label", "weight"
    )
    num_partitions = documents.sparkSession.sparkContext.defaultParallelism
    return materialize(examples.repartition(num_partitions, "text").distinct())
