"""Holdout splits and size-limited samples for model training. Both hash ids only, so they are deterministic."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.columns import null_as_false
from waybill.sources.storage import materialize

SAMPLE_HASH_RANGE = 2**53


def is_held_out(doc_id: Column, num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, one of `num_folds`. Null ids are never held out."""
    return null_as_false(F.crc32(doc_id.cast("string")) % num_folds == 0)


def stratified_sample(df: DataFrame, stratum_col: str, limit: int) -> DataFrame:
    """Sample at most `limit` rows per value of `stratum_col`, selected by a hash of `doc_id`.

    Expects a materialized input and a low-cardinality `stratum_col`. The added `weight` column is the number of
    input rows each sampled row represents. Rows are prefiltered, so the final sort sees about twice the limit
    regardless of the number of tasks.
    """
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_HASH_RANGE))
    samples = [
        df.filter(
            (F.col(stratum_col) == value)
            & (id_hash < SAMPLE_HASH_RANGE * min(1.0, (2 * limit + 100) / size))
        )
        .orderBy(id_hash, "doc_id")
        .limit(limit)
        .withColumn("weight", F.lit(max(1.0, size / limit)))
        for value, size in df.groupBy(stratum_col).count().collect()
    ]
    return reduce(
        DataFrame.unionByName, samples, df.limit(0).withColumn("weight", F.lit(1.0))
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample at most `per_class` documents for each of labels 0 and 1, returning `doc_id`, `label` and `weight`.

    Other labels, including null, are ignored. If an id has multiple labels, the highest is used.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        F.col("label").isin(0, 1)
    )
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    return stratified_sample(materialize(doc_labels), "label", per_class)
