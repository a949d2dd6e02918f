"""Command-line entry point for the corpus jobs: ``python -m tallyloom.llm --help``."""

from tallyloom.cli import main
from tallyloom.llm import jobs

JOBS = (
    jobs.license_report,
    jobs.toxicity_scores,
    jobs.chat_examples,
    jobs.source_mix,
    jobs.mixed_documents,
    jobs.near_duplicates,
    jobs.quality_report,
    jobs.contamination_report,
    jobs.decontaminated_texts,
    jobs.language_model_scores,
    jobs.packed_sequences,
    jobs.shard_manifest,
    jobs.shuffled_shards,
    jobs.repeat_report,
    jobs.unrepeated_texts,
    jobs.token_alignments,
    jobs.token_links,
    jobs.vocabulary_map,
    jobs.alignment_report,
    jobs.divergence_report,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
