import random
from collections import Counter

import pytest

import corpus_pipeline
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.jobs import read_corpus_table
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    with_conflicting_columns,
)

CLEAN = range(100, 300)
TOXIC = range(300, 360)
COPIES = range(400, 410)
QUOTING = 500


def write_tables(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(21)
    passage = make_random_text(rng, 30)
    texts = {doc_id: make_random_text(rng, 100) for doc_id in CLEAN}
    texts[100] = f"{make_random_text(rng, 5000)} {passage}"
    # A made-up insult marks the toxic texts.
    texts |= {
        doc_id: " blargh ".join(make_random_text(rng, 20) for _ in range(5))
        for doc_id in TOXIC
    }
    texts |= {doc_id: texts[100] + " edit" * (doc_id % 2) for doc_id in COPIES}
    texts[QUOTING] = f"{make_random_text(rng, 100)} {passage}"
    rows = [
        (doc_id, text, "ab"[doc_id % 2]) for doc_id, text in texts.items()
    ] + make_edge_case_rows()
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in [*CLEAN, *TOXIC[:40]]]
    return {
        "documents": with_conflicting_columns(
            make_documents_df(spark, rows),
            "score",
            "document",
            "n_words",
            "copies",
            "fingerprint",
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(1, passage)], "item_id long, text string"),
    }


def test_each_stage_processes_previous_stage_output(spark, tables, tmp_path):
    packed_df = corpus_pipeline.run(
        spark, write_tables(tmp_path, **tables), str(tmp_path)
    )
    stage_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == tables["documents"].dtypes for df in stage_dfs)
    input_ids, non_toxic_ids, deduplicated_ids, decontaminated_ids, mixed_ids = (
        Counter(row.doc_id for row in df.select("doc_id").collect())
        for df in (tables["documents"], *stage_dfs)
    )
    assert input_ids - non_toxic_ids == Counter(TOXIC)
    assert non_toxic_ids - deduplicated_ids == Counter([*COPIES, 2, 3, 8, 9, None])
    assert deduplicated_ids - decontaminated_ids == Counter([QUOTING])
    assert set(mixed_ids) <= set(decontaminated_ids) and mixed_ids != decontaminated_ids
    doc_starts_df = packed_df.selectExpr(
        "inline(arrays_zip(doc_ids, doc_offsets))"
    ).filter("doc_offsets = 0")
    assert Counter(row.doc_ids for row in doc_starts_df.collect()) == mixed_ids
    assert max(mixed_ids.values()) > 1
    assert all(
        len(set(ids)) == len(ids)
        for (ids,) in packed_df.selectExpr("array_compact(doc_ids)").collect()
    )
    assert (
        find_contamination(stage_dfs[2], tables["benchmark"])
        .filter("n_hit > 0")
        .isEmpty()
    )


def test_decontamination_removes_benchmark_passages_and_preserves_clean_documents(
    spark, sample_dir
):
    documents_df, benchmark_df = (
        read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "benchmark")
    )
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, documents_df, sample_dir
    )
    assert (
        find_contamination(decontaminated_df, benchmark_df)
        .filter("n_hit > 0 OR n_chars != length(text)")
        .isEmpty()
    )
    below_threshold_df = find_contamination(documents_df, benchmark_df).filter(
        "NOT contaminated"
    )
    assert_same_rows(
        decontaminated_df.select("doc_id"), below_threshold_df.select("doc_id")
    )
    assert_same_rows(
        decontaminated_df.intersect(documents_df),
        below_threshold_df.filter("n_hit = 0").select(documents_df.columns),
    )


def test_redaction_does_not_create_new_benchmark_match(spark, tmp_path):
    benchmark_df = spark.createDataFrame(
        [(1, "left right"), (2, "quiz")], "item_id long, text string"
    )
    documents_df = make_documents_df(spark, ["left quiz right" + " word" * 30])
    decontaminated_df = corpus_pipeline.drop_contaminated(
        spark, documents_df, write_tables(tmp_path, benchmark=benchmark_df)
    )
    assert decontaminated_df.first().text == "left … right" + " word" * 30


@pytest.mark.parametrize(("stage", "rows"), [(0, 13), (1, 8), (2, 13)])
def test_filter_stage_handles_edge_case_rows_in_isolation(
    spark, tables, odd, tmp_path, stage, rows
):
    documents_df = with_conflicting_columns(
        odd, "document", "spans", "n_chars", "predicted"
    )
    filtered_df = corpus_pipeline.STAGES[stage][1](
        spark, documents_df, write_tables(tmp_path, **tables)
    )
    assert filtered_df.dtypes == documents_df.dtypes
    remaining_rows = Counter(collect_rows(filtered_df))
    assert remaining_rows.total() == rows and remaining_rows <= Counter(
        collect_rows(documents_df)
    )


def test_interrupted_run_resumes_after_last_completed_stage(spark, tables, tmp_path):
    interrupted_dir = tmp_path / "stopped"
    resumed_dir = tmp_path / "resumed"
    make_documents_df(
        spark, [(7, "kept twice"), (7, "kept twice"), (8, "kept")]
    ).write.parquet(str(interrupted_dir / "source_mixing"))
    (interrupted_dir / "token_packing").mkdir()
    # Simulate a partial file left by an interrupted write.
    (interrupted_dir / "token_packing" / "part-0.parquet").write_bytes(b"PAR1")
    paths_before = sorted(interrupted_dir.rglob("*"))
    packed_df = corpus_pipeline.run(
        spark,
        write_tables(tmp_path, **tables),
        str(resumed_dir),
        resume_dir=str(interrupted_dir),
    )
    assert_same_rows(packed_df.selectExpr("explode(doc_ids)"), [(7,), (7,), (8,)])
    assert [path.name for path in resumed_dir.iterdir()] == [
        "token_packing"
    ] and sorted(interrupted_dir.rglob("*")) == paths_before


def test_empty_tables_produce_no_sequences(spark, tables, tmp_path):
    empty_tables = {name: df.limit(0) for name, df in tables.items()}
    assert (
        corpus_pipeline.run(spark, write_tables(tmp_path, **empty_tables)).collect()
        == []
    )
