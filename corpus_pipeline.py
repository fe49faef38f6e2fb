"""From raw documents to a tokenized training mix, in five stages.

Each stage takes a session, the previous stage's output, and the input table directory. All stages except the last
preserve the input columns. Null and empty texts are processed normally: they are never classified as toxic, form a
single duplicate group, and encode to zero tokens. Empty input produces empty output at every stage. Long texts
are never truncated: each stage classifies, redacts, counts or encodes the full text.

    spark-submit corpus_pipeline.py SOURCE RESULT
"""

import argparse

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.llm.bpe import BpeTokenizer, read_ranks
from waybill.llm.mixing import assign_cyclic_weights, mix_sources
from waybill.llm.personal_data import find_personal_data, redact
from waybill.llm.queries import (
    MIX_PLAN,
    SIMHASH_CONFIG,
    SOURCE_WEIGHTS,
    read_labels,
    read_table,
)
from waybill.llm.rows import restore_columns, stash_columns
from waybill.llm.toxicity import drop_toxic, train_toxicity
from waybill.session import build_session
from waybill.sources.storage import (
    new_scratch_path,
    own_scratch,
    delete_folder,
    write_and_read,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on `sf_dir`. Duplicate rows are all kept or all dropped."""
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID from each group of exact and near duplicates."""
    return SIMHASH_CONFIG.deduplicate(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with its entity type and update `n_chars` for redacted texts. No rows are dropped."""
    annotated_df = find_personal_data(
        stash_columns(docs, "doc_id", "text", "n_chars")
    ).documents
    redacted_df = annotated_df.withColumn("text", redact(F.col("text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return restore_columns(redacted_df.withColumn("n_chars", n_chars), docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return a shuffled, weighted mix of the sources. Upsampled documents are repeated with the same ID."""
    mixture = mix_sources(
        stash_columns(docs, "doc_id", "text", "source"),
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        MIX_PLAN,
    )
    return restore_columns(mixture.rows, docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning its ID, language, source, `shard`, `position`, `token_ids` and `n_tokens`."""
    token_ids = BpeTokenizer(spark, read_ranks()).encode("text").alias("token_ids")
    encoded_df = docs.select(
        "doc_id", "lang", "source", *_mix_order_columns(docs), token_ids
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def _mix_order_columns(docs: DataFrame) -> list[Column]:
    """Derive `shard` and `position`. Each shard is one numbered file if the mix is stored, or else one partition."""
    try:
        file_metadata = docs.metadataColumn("_metadata")
        shard, position = (
            F.regexp_extract(file_metadata["file_name"], r"^part-(\d+)", 1),
            file_metadata["row_index"],
        )
    except AnalysisException:
        shard, position = (
            F.spark_partition_id(),
            F.monotonically_increasing_id() % 2**33,
        )
    return [shard.try_cast("int").alias("shard"), position.alias("position")]


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("mixing", mix_to_weights),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output to shared storage.

    Only the final output is retained, so no copy of the texts is left behind, whether the run succeeds or fails.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch_paths = []
    try:
        for name, stage in STAGES:
            scratch_paths.append(new_scratch_path(spark, name))
            with own_scratch(spark):
                docs = write_and_read(stage(spark, docs, sf_dir), scratch_paths[-1])
            if len(scratch_paths) > 1:
                delete_folder(spark, scratch_paths.pop(0))
    except BaseException:
        for path in scratch_paths:
            delete_folder(spark, path)
        raise
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of the tables documents and labels")
    parser.add_argument("result", help="a new Parquet folder for the tokenized mix")
    args = parser.parse_args()
    run(build_session(), args.source).write.parquet(args.result)
