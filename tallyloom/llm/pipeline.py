"""Pipeline stages that turn raw documents into packed training sequences, and a runner that checkpoints each stage.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Every stage except packing
returns exactly its input columns, regardless of their names. Empty input yields empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyloom import storage
from tallyloom.llm.decontamination import find_contamination, redact_spans
from tallyloom.llm.jobs import SOURCE_WEIGHTS, read_corpus_table, train_toxicity_model
from tallyloom.llm.mixing import apply_mix, plan_mix
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.simhash import drop_near_duplicates
from tallyloom.llm.tokenizer import read_ranks
from tallyloom.workspace import resolve_output_dir, ensure_min_parallelism

Stages = Sequence[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]]

# Replaces a redacted benchmark passage. It counts as a word, so the words on either side cannot form a new match.
REDACTION_MARKER = "…"


def _nest_document(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``document`` struct next to its ``text``, so result columns cannot overwrite input columns."""
    return ensure_min_parallelism(docs).select("text", F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null or empty text scores the base rate of toxic labels. Long texts are not truncated, and duplicate rows get the
    same result.
    """
    return (
        train_toxicity_model(spark, sf_dir)
        .score(_nest_document(docs))
        .filter("predicted = 0")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each group of near-duplicates.

    Null, empty and blank texts are duplicates of each other. Identical rows collapse to one, and null ids sort last.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages, and redact those passages from the rest.

    An integer ``n_chars`` column, if present, is updated to match the redacted text. Documents with no match are
    unchanged, including those with null or empty text, and duplicate rows get the same result.
    """
    contamination_df = find_contamination(
        _nest_document(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    redacted_text = redact_spans(F.col("text"), F.col("spans"), REDACTION_MARKER)
    redacted_doc = F.col("document").withField("text", redacted_text)
    if "n_chars" in docs.columns and isinstance(
        n_chars_type := docs.schema["n_chars"].dataType, IntegralType
    ):
        redacted_doc = redacted_doc.withField(
            "n_chars", F.length(redacted_text).cast(n_chars_type)
        )
    retained_df = contamination_df.filter("not contaminated")
    return retained_df.select(
        F.inline(
            F.array(
                F.when(F.col("n_hit") > 0, redacted_doc).otherwise(F.col("document"))
            )
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share of the word count.

    A null source is treated as its own source, null text has zero words, and duplicate rows are sampled together.
    """
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the token ids into fixed-length sequences.

    Null or empty text yields only the end token, long texts are split without truncation, and duplicates are placed in
    different sequences.
    """
    return pack_documents(ensure_min_parallelism(docs), read_ranks())


def _last_completed_stage(spark: SparkSession, stages: Stages, run_dir: str) -> int:
    """Return the 1-based index of the last stage with a ``_SUCCESS`` marker in ``run_dir``, or 0 if there is none."""
    success_flags = (
        storage.exists(spark, f"{run_dir}/{name}/_SUCCESS") for name, _ in stages
    )
    return max(
        (index for index, is_complete in enumerate(success_flags, 1) if is_complete),
        default=0,
    )


def run_stages(
    spark: SparkSession,
    stages: Stages,
    sf_dir: str,
    output_dir: str | None = None,
    resume_dir: str | None = None,
) -> DataFrame:
    """Run the named stages in order on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is checkpointed to a new Parquet table under ``output_dir`` (by default, a new directory in the cluster's
    shared storage), which the next stage reads. Losing an executor therefore recomputes at most part of one stage.
    To resume an interrupted run, pass its directory as ``resume_dir``: the new run continues after the last completed
    stage and does not modify that directory. The tables in ``sf_dir`` must not have changed in between.
    """
    run_dir = resolve_output_dir(spark, output_dir)
    num_completed = (
        _last_completed_stage(spark, stages, resume_dir) if resume_dir else 0
    )
    docs = (
        spark.read.parquet(f"{resume_dir}/{stages[num_completed - 1][0]}")
        if num_completed
        else read_corpus_table(spark, sf_dir)
    )
    for name, stage in stages[num_completed:]:
        result_df = stage(spark, docs, sf_dir)
        result_df.write.parquet(f"{run_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{run_dir}/{name}")
    return docs
