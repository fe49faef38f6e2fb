"""Tests that jobs run from the command line write their complete output."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import read_rows
from waybill.llm.__main__ import main


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("document_fingerprints", "documents", "doc_id"),
        ("formatted_conversations", "conversations", "conv_id"),
    ],
)
def test_job_writes_one_row_per_id(spark, sample_dir, tmp_path, job, table, key):
    main([job, sample_dir, str(tmp_path / "result")])
    output_ids = pq.read_table(tmp_path / "result")[key].to_pylist()
    assert sorted(output_ids) == sorted(
        {row[key] for row in read_rows(sample_dir, table)}
    )
