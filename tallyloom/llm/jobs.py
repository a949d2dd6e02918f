"""Corpus jobs. Each job applies one operator, with production settings, to the tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.alignment import (
    align_tokens,
    count_linked_pairs,
    explode_token_links,
    summarize_alignments,
)
from tallyloom.llm.chat import format_conversations
from tallyloom.llm.decontamination import find_contamination, redact_spans
from tallyloom.llm.divergence import compute_source_divergence
from tallyloom.llm.examples import sample_labelled_examples
from tallyloom.llm.language_model import fit_language_model
from tallyloom.llm.licenses import find_license_notices
from tallyloom.llm.mixing import apply_mix, plan_mix
from tallyloom.llm.packing import SEQUENCE_LENGTH, pack_documents
from tallyloom.llm.quality import fit_quality_model
from tallyloom.llm.repeats import MIN_REPEAT_BYTES, remove_repeats
from tallyloom.llm.sharding import shuffle_into_shards, write_shards
from tallyloom.llm.simhash import find_near_duplicate_groups
from tallyloom.llm.tokenizer import read_ranks
from tallyloom.llm.tokenizer_pair import Vocabularies
from tallyloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from tallyloom.sources.tables import table_path
from tallyloom.workspace import (
    materialize_to_parquet,
    resolve_output_dir,
    ensure_min_parallelism,
)

# Phrases whose exact matches the license report counts and locates.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")
# Mixing weights, assigned cyclically to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out(num_folds: int) -> Column:
    """Flag rows whose ``doc_id`` hashes to the held-out fold, one of ``num_folds``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(1)
        .alias("held_out")
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labeled documents, excluding the held-out fold."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(TOXICITY_FOLDS)
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir), train_labels)


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses and the positions of exact matches of the base phrases.

    ``labels`` includes fuzzy matches and all other known notices. ``score`` is the highest similarity, or 0.
    """
    notices_df = find_license_notices(
        ensure_min_parallelism(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    )
    base_notices = F.filter(
        "notices",
        lambda notice: (notice["edits"] == 0) & notice["phrase"].isin(*BASE_PHRASES),
    )

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(notices["label"])), ",")

    return notices_df.select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start_word"]).alias("first_word"),
        F.array_max(base_notices["start_word"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.similarity"), F.lit(0.0)).alias("score"),
        "notices",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels for evaluation."""
    documents = ensure_min_parallelism(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    scored_df = train_toxicity_model(spark, data_dir).score(documents)
    return scored_df.select(
        "doc_id",
        held_out(TOXICITY_FOLDS),
        "score",
        "predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as training text with a loss mask that selects the assistant turns."""
    return format_conversations(read_corpus_table(spark, data_dir, "conversations"))


def source_mix(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, including repeated copies."""
    plan = plan_mix(read_corpus_table(spark, data_dir), SOURCE_WEIGHTS, seed=seed)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies as taken",
        "source",
        "copies",
    )


def mixed_documents(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return the training mix, with one row for each document copy planned by ``source_mix``."""
    documents = read_corpus_table(spark, data_dir)
    return apply_mix(documents, plan_mix(documents, SOURCE_WEIGHTS, seed=seed))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near-duplicates."""
    groups_df = find_near_duplicate_groups(
        ensure_min_parallelism(
            read_corpus_table(spark, data_dir).select("doc_id", "text")
        )
    )
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def quality_report(
    spark: SparkSession, data_dir: str, max_trusted_bytes: int = 32 << 20
) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for every document.

    The target distribution is fitted on up to ``max_trusted_bytes`` of the documents labeled as high quality.
    """
    documents = read_corpus_table(spark, data_dir).select("doc_id", "text")
    positive_labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .selectExpr("doc_id", "quality as label")
    )
    corpus = ensure_min_parallelism(documents)
    trusted_df = sample_labelled_examples(
        documents, positive_labels, max_trusted_bytes, count_copies=True
    )
    scored_df = fit_quality_model(corpus, trusted_df, trusted_weight="weight").judge(
        corpus
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored_df.select("doc_id", *metric_cols, "base_failed", "kept", "log_ratio")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per document, the words that overlap benchmark passages and the benchmark items matched."""
    documents = ensure_min_parallelism(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def decontaminated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove benchmark passages from every text. ``spans`` lists the removed ranges of the original text."""
    documents = ensure_min_parallelism(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    contamination_df = find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id", redact_spans(F.col("text"), F.col("spans")).alias("text"), "spans"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language model on four fifths of the documents, and give the log10 probability of every document."""
    documents = ensure_min_parallelism(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    is_held_out = held_out(LANGUAGE_MODEL_FOLDS)
    scored_df = fit_language_model(documents.filter(~is_held_out)).score(documents)
    return scored_df.select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    vocabulary: str | None = None,
    length: int = SEQUENCE_LENGTH,
) -> DataFrame:
    """Write all documents as packed token ids to a new ``packed_sequences`` table and return it."""
    documents = ensure_min_parallelism(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    sequences_df = pack_documents(documents, read_ranks(vocabulary), length)
    output_path = f"{resolve_output_dir(spark, output_dir)}/packed_sequences"
    sequences_df.write.parquet(output_path)
    return spark.read.schema(sequences_df.schema).parquet(output_path)


def shard_manifest(
    spark: SparkSession, data_dir: str, shards: int = 8, seed: int = 0
) -> DataFrame:
    """Assign documents to random shards of equal row count and return each one's shard, slot and text checksum.

    ``size`` is the text length in bytes plus a separator, treating null text as empty. ``grown_shard`` is null because
    adding a shard requires a full reshuffle. Only the manifest entries are shuffled; ``shuffled_shards`` writes the
    documents with the same assignment.
    """
    text = F.coalesce("text", F.lit(""))
    manifest_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    sharded_df = shuffle_into_shards(manifest_df, shards, seed)
    return sharded_df.selectExpr(
        *manifest_df.columns,
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shards: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Write the shuffled documents to a new ``shuffled_shards`` table, partitioned by shard, and return it."""
    sharded_df = shuffle_into_shards(read_corpus_table(spark, data_dir), shards, seed)
    output_path = f"{resolve_output_dir(spark, output_dir)}/shuffled_shards"
    write_shards(sharded_df, output_path)
    return spark.read.schema(sharded_df.schema).parquet(output_path)


def repeat_report(
    spark: SparkSession, data_dir: str, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Count each document's bytes that duplicate a passage of an earlier document, and checksum the remainder."""
    return remove_repeats(read_corpus_table(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def unrepeated_texts(
    spark: SparkSession, data_dir: str, min_bytes: int = MIN_REPEAT_BYTES
) -> DataFrame:
    """Remove passages duplicated from earlier documents. ``spans`` lists the removed byte ranges of the original text.

    A multi-byte character that a passage only partly covers is preserved.
    """
    deduplicated_df = remove_repeats(
        read_corpus_table(spark, data_dir), min_bytes, whole_characters=True
    )
    return deduplicated_df.select(
        "doc_id", F.make_valid_utf8(F.col("kept").cast("string")).alias("text"), "spans"
    )


def token_alignments(
    spark: SparkSession,
    data_dir: str,
    byte_level: str | None = None,
    sentence_piece: str | None = None,
) -> DataFrame:
    """Tokenize every document with a byte-level and a SentencePiece vocabulary, and align the two tokenizations."""
    documents = ensure_min_parallelism(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return align_tokens(documents, Vocabularies.read(byte_level, sentence_piece))


def token_links(
    spark: SparkSession,
    data_dir: str,
    byte_level: str | None = None,
    sentence_piece: str | None = None,
) -> DataFrame:
    """List each document's overlapping token pairs and their shared bytes, for label transfer between tokenizers."""
    alignments = token_alignments(spark, data_dir, byte_level, sentence_piece)
    return explode_token_links(
        alignments, Vocabularies.read(byte_level, sentence_piece)
    )


def vocabulary_map(
    spark: SparkSession,
    data_dir: str,
    byte_level: str | None = None,
    sentence_piece: str | None = None,
) -> DataFrame:
    """Count the documents in which each cross-vocabulary pair of token ids overlaps, and flag each id's best match."""
    return count_linked_pairs(
        token_alignments(spark, data_dir, byte_level, sentence_piece)
    )


def alignment_report(
    spark: SparkSession,
    data_dir: str,
    byte_level: str | None = None,
    sentence_piece: str | None = None,
) -> DataFrame:
    """Report how closely each document's two tokenizations agree and how well the vocabulary map covers its links."""
    alignments = materialize_to_parquet(
        token_alignments(spark, data_dir, byte_level, sentence_piece)
    )
    return summarize_alignments(alignments, count_linked_pairs(alignments))


def divergence_report(
    spark: SparkSession,
    data_dir: str,
    min_documents: int = 10,
    top_terms: int = 10,
    without_copies: bool = False,
) -> DataFrame:
    """For each source, rank the other sources in its language by term divergence and list its most distinctive terms.

    ``without_copies`` deduplicates texts within each source.
    """
    return compute_source_divergence(
        read_corpus_table(spark, data_dir), min_documents, top_terms, not without_copies
    )
