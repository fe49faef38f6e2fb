"""Each pipeline stage's changes carry through to the output. All insults and personal data are synthetic."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from waybill.sources.storage import materialize

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def write_tables(data_dir, texts):
    docs = [
        {
            "doc_id": n,
            "text": text,
            "source": ("a", None)[n % 2],
            "n_chars": len(text or ""),
        }
        for n, text in texts
    ]
    pq.write_table(
        pa.Table.from_pylist(docs, DOCUMENTS_SCHEMA), data_dir / "documents.parquet"
    )
    label_rows = [
        {"doc_id": n, "toxic": int("Zorx" in text)} for n, text in texts if n < 100
    ]
    pq.write_table(
        pa.Table.from_pylist(label_rows, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, tiktoken_encoding):
    texts = {n: random_text(n, 40) + " Zorx!" * (n % 5 == 0) for n in range(150)}
    texts |= {
        200: texts[1],
        201: texts[2].upper(),
        202: "Mail ann@example.org now",
        **dict(enumerate(EDGE_CASE_TEXTS, 300)),
    }
    data_dir = write_tables(tmp_path, [*texts.items(), (3, texts[3])])
    docs = with_conflicting_columns(spark.read.parquet(f"{data_dir}/documents.parquet"))
    docs = docs.withColumns(
        {
            name: F.lit(name)
            for name in ("spans", "epoch", "shard", "score", "token_ids")
        }
    )
    input_row, outputs = docs.first(), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        outputs[name] = docs.collect()
        assert name == "encoding" or (docs.columns, outputs[name][0][5:]) == (
            input_row.__fields__,
            input_row[5:],
        )

    non_toxic_ids = {n for n, text in texts.items() if "Zorx" not in (text or "")}
    assert {row.doc_id for row in outputs["toxicity"]} == non_toxic_ids
    assert sorted(row.doc_id for row in outputs["near_duplicates"]) == sorted(
        non_toxic_ids - {200, 201, 301, 302}
    )
    texts[202] = "Mail <email> now"
    assert len(outputs["personal_data"]) == len(outputs["near_duplicates"])
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text or ""))
        for row in outputs["personal_data"]
    )
    sample_counts = Counter(row.doc_id for row in outputs["mixing"])
    assert max(sample_counts.values()) == 2
    assert Counter(row.doc_id for row in outputs["encoding"]) == sample_counts
    assert all(
        tiktoken_encoding.decode(row.token_ids) == (texts[row.doc_id] or "")
        for row in outputs["encoding"]
    )
    sorted_rows = sorted(outputs["encoding"], key=lambda row: (row.shard, row.position))
    assert [row.doc_id for row in sorted_rows] == [
        row.doc_id for row in outputs["mixing"]
    ]


def test_encode_derives_shard_and_position_from_partitions_of_unmaterialized_input(
    spark,
):
    docs = spark.range(4, numPartitions=2).selectExpr(
        "id as doc_id", "'a' as text", "'en' as lang", "'s' as source"
    )
    positions_df = corpus_pipeline.encode(spark, docs, "").select("shard", "position")
    assert positions_df.collect() == [(0, 0), (0, 1), (1, 0), (1, 1)]


def test_empty_corpus_returns_no_rows_and_keeps_only_final_checkpoint(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path / "shared"))
    assert corpus_pipeline.run(session, write_tables(tmp_path, [])).collect() == []
    assert [
        path.name.partition("-")[0] for path in (tmp_path / "shared/waybill").iterdir()
    ] == ["encoding"]
