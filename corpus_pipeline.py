"""Five-stage pipeline from raw documents to packed training sequences. Each stage reads a persisted table."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.llm.pipeline import (
    drop_contaminated,
    drop_toxic,
    keep_one_of_each_group,
    mix_sources,
    pack_sequences,
    run_stages,
)

STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir`` and return the packed sequences.

    Each stage's table is written under ``output_dir``. To resume an interrupted run, pass its output directory as
    ``resume_dir``.
    """
    return run_stages(spark, STAGES, sf_dir, output_dir, resume_dir)
