"""Check every job against its reference SQL on sample and edge-case tables, and for no output on empty tables."""

import math

import pytest

from tallyloom.cli import get_jobs
from tests.documents import write_files
from tests.helpers import (
    assert_matches_sql,
    make_data_dir,
    run_ahead,
    get_reference_sql,
)
from tests.odd_tables import EDGE_CASE_PAGE_FILES, EdgeCaseTableGenerator

JOBS = get_jobs()
CASES = [(name, "sample") for name, job in JOBS.items() if get_reference_sql(job)]
CASES += [(name, tables) for tables in ("odd", "empty") for name in JOBS]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, tmp_path_factory):
    data_dirs = {
        "sample": sample_dir,
        "odd": make_data_dir(
            tmp_path_factory.mktemp("odd"), **EdgeCaseTableGenerator(11).all()
        ),
        "empty": make_data_dir(tmp_path_factory.mktemp("empty")),
    }

    write_files(data_dirs["odd"], EDGE_CASE_PAGE_FILES)

    def check_job(name, tables):
        result_df = JOBS[name](spark, data_dirs[tables])
        if tables == "empty":
            assert result_df.collect() == []
        elif sql := get_reference_sql(JOBS[name]):
            assert_matches_sql(result_df, data_dirs[tables], sql)
        else:
            rows = result_df.collect()
            assert rows and all(
                math.isfinite(value)
                for row in rows
                for value in row
                if isinstance(value, float)
            )

    with run_ahead(request, test_job, check_job) as futures:
        yield futures


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_job(request, outcomes, name, tables):
    outcomes[request.node].result()
