"""Compare each job with its brute-force reference model and its SQL, on sample and adversarial datasets."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

import waybill
from tests import hostile
from tests.compare import assert_same_rows, collect_rows
from tests.model import MODELS
from tests.model.terms import Dataset
from waybill.catalog import JOBS
from waybill.sources.schemas import TABLE_SCHEMAS

SQL_FILES = {
    path.stem: path
    for path in Path(waybill.__file__).parent.rglob("*.sql")
    if path.stem in JOBS
}
# Jobs whose results may vary within bounds, or that read files. Covered by test_estimates, test_fanout and test_sites.
JOBS_WITHOUT_MODEL = {
    "dead_letter_error_clusters",
    "fanout_optional_timeouts",
    "site_folder_intake",
}


@pytest.fixture(scope="module", params=["sample", "hostile"])
def runs(request, spark, strained, sample_dir, tmp_path_factory):
    """Yield the dataset and a future per selected job. Jobs run concurrently because small jobs mostly wait."""
    is_sample = request.param == "sample"
    session = spark if is_sample else strained
    source_dir = (
        sample_dir
        if is_sample
        else hostile.write_all_tables(tmp_path_factory.mktemp("hostile"))
    )
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    job_names = sorted(
        {case["name"] for case in selected_cases if case["runs"] == request.param}
    )
    with ThreadPoolExecutor(4) as pool:
        yield Dataset(source_dir), {
            name: pool.submit(
                lambda job: collect_rows(job(session, source_dir)), JOBS[name]
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(MODELS))
def test_job_matches_reference_model(runs, name):
    data, futures = runs
    assert_same_rows(futures[name].result(), MODELS[name](data))


@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_job_matches_reference_sql(runs, name):
    data, futures = runs
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.register(table, pq.read_table(f"{data.folder}/{table}.parquet"))
        assert_same_rows(
            futures[name].result(),
            connection.sql(SQL_FILES[name].read_text()).fetchall(),
        )
