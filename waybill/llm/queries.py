"""Jobs that run the corpus operators on a directory of tables, using production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic),
`embeddings` (vec_id, embedding, label) and `conversations` (conv_id, turn, role, text), each as `NAME.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.columns import named, record
from waybill.functions.text import digest
from waybill.llm.bpe import BpeTokenizer, read_ranks
from waybill.llm.chat import format_conversations, text_parts
from waybill.llm.fingerprints import MinHash
from waybill.llm.hard_negatives import HardNegativeConfig
from waybill.llm.hyperminhash import HyperMinHash
from waybill.llm.language_model import BloomLanguageModel
from waybill.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    mix_sources,
    source_key,
    word_count,
)
from waybill.llm.personal_data import PII_FORMATS, find_personal_data
from waybill.llm.quality import score_quality
from waybill.llm.rows import broadcast_or_salted_join
from waybill.llm.samples import is_held_out
from waybill.llm.search import PivotTable
from waybill.llm.simhash import SimHash
from waybill.llm.toxicity import train_toxicity
from waybill.llm.unigrams import Unigrams
from waybill.llm.vector_codes import Codebooks
from waybill.llm.vectors import quantize
from waybill.sources.storage import escape_glob, materialize
from waybill.sources.tables import repartition_if_small

CLASSIFIER_FOLDS, LANGUAGE_MODEL_FOLDS = 5, 10
MINHASH_CONFIG = MinHash(shingle_words=5, bins=128, bits=8)
SIMHASH_CONFIG = SimHash(shingle_words=4, radius=4)
HYPERMINHASH_CONFIG = HyperMinHash(shingle_words=3, percent=85, band_registers=6)
EMBEDDING_SCALE = 256
SOURCE_WEIGHTS = (5, 2, 1)
MIX_PLAN = MixPlan(share=1.5, max_epochs=2)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning by its first column if it is too small to use all cores as stored."""
    path = f"{source_dir}/{table}.parquet"
    df = spark.read.parquet(escape_glob(path))
    return repartition_if_small(df, path, df.columns[:1])


def read_labels(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    """Read one label column as (`doc_id`, `label`)."""
    return read_table(spark, source_dir, "labels").select(
        "doc_id", F.col(column).alias("label")
    )


def with_vectors(embeddings: DataFrame) -> DataFrame:
    """Replace `embedding` with an integer `vector`, quantized in steps of 1/256."""
    return embeddings.withColumn("vector", quantize("embedding", EMBEDDING_SCALE)).drop(
        "embedding"
    )


def _in_holdout_fold(n_folds: int) -> Column:
    return is_held_out(F.col("doc_id"), n_folds)


def _select_predictions(scored: DataFrame, *extra_cols: str) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        _in_holdout_fold(CLASSIFIER_FOLDS).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's packed MinHash fingerprint."""
    fingerprint = MINHASH_CONFIG.fingerprint("text").alias("fingerprint")
    return read_table(spark, source_dir, "documents").select("doc_id", fingerprint)


def formatted_conversations(
    spark: SparkSession, source_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Format each conversation as training text, with its loss spans and token counts."""
    turns = read_table(spark, source_dir, "conversations").withColumn(
        "parts", text_parts("text")
    )
    return format_conversations(turns, BpeTokenizer(spark, read_ranks(ranks_file)))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for toxicity and locate its offending sentences. One fold of labels is held out."""
    docs = read_table(spark, source_dir, "documents")
    model = train_toxicity(
        docs,
        read_labels(spark, source_dir, "toxic").filter(
            ~_in_holdout_fold(CLASSIFIER_FOLDS)
        ),
    )
    scored = docs.select("doc_id", model.assess("text").alias("found"))
    return _select_predictions(scored.select("doc_id", "found.*"), "offending")


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute combined and per-view quality scores for every document. One fold of labels is held out."""
    labels = read_labels(spark, source_dir, "quality").filter(
        ~_in_holdout_fold(CLASSIFIER_FOLDS)
    )
    quality = score_quality(read_table(spark, source_dir, "documents"), labels)
    return _select_predictions(quality.scores, "content_score", "metadata_score")


def personal_data_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's span count per known format, a digest of those spans, and all spans as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    annotated = find_personal_data(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    ).documents
    counts = {
        f"n_{kind}": F.size(filter_spans(kind)).cast("long") for kind in PII_FORMATS
    }
    span_cols = named(
        base_sha256=digest(serialize_spans(filter_spans(*PII_FORMATS))),
        spans=serialize_spans("spans"),
    )
    return annotated.select("doc_id", *named(**counts), *span_cols)


def nearest_embeddings(
    spark: SparkSession, source_dir: str, every: int = 50, k: int = 5
) -> DataFrame:
    """For each id divisible by `every`, find the top `k` other embeddings by inner product of quantized vectors."""
    vectors = with_vectors(read_table(spark, source_dir, "embeddings"))
    return PivotTable.build(vectors).top_k(
        vectors.filter(F.col("vec_id") % every == 0), k
    )


def source_mix_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mix the sources and report how many words each document contributes to the shards, including repeats."""
    docs = read_table(spark, source_dir, "documents")
    derived_cols = named(
        key=source_key(),
        size=word_count("text"),
        serial=F.monotonically_increasing_id(),
    )
    doc_sizes = materialize(docs.select("doc_id", "source", *derived_cols))
    mixture = mix_sources(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        MIX_PLAN,
        size=F.col("size"),
    )
    usage = mixture.rows.groupBy("serial").agg(
        *named(taken=F.sum("size"), shards=F.sort_array(F.collect_list("shard")))
    )
    targets = mixture.sources.select(source_key().alias("key"), "source_size", "target")
    report = broadcast_or_salted_join(
        doc_sizes.join(usage, "serial", "left"), targets, ["key"]
    )
    usage_cols = named(
        taken=F.coalesce("taken", F.lit(0)), shards=F.coalesce("shards", F.array())
    )
    return report.select(
        "doc_id", "size", "source_size", "target", *usage_cols, "source"
    )


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near-duplicates."""
    components = SIMHASH_CONFIG.components(read_table(spark, source_dir, "documents"))
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's log10 probability under the unigram baseline and the n-gram model, and its perplexity.

    One fold of ids is held out of training; null ids belong to no fold.
    """
    docs = read_table(spark, source_dir, "documents").select(
        "doc_id", "text", _in_holdout_fold(LANGUAGE_MODEL_FOLDS).alias("held_out")
    )
    train_docs = docs.filter(~F.col("held_out"))
    model = BloomLanguageModel.train(train_docs)
    scored = Unigrams.count(train_docs).score(model.score(docs))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    perplexity = F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity")
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        perplexity,
    )


def token_round_trip(
    spark: SparkSession, source_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    round_trip = (
        BpeTokenizer(spark, read_ranks(ranks_file)).round_trip("text").alias("trip")
    )
    summary_cols = named(
        n_tokens=F.size("trip.ids").cast("long"),
        ids_sha256=digest(F.array_join(F.col("trip.ids").cast("array<string>"), " ")),
        decoded_sha256=digest("trip.decoded"),
    )
    return (
        read_table(spark, source_dir, "documents")
        .select("doc_id", round_trip)
        .select("doc_id", *summary_cols)
    )


def hard_negative_triples(
    spark: SparkSession, source_dir: str, every: int = 100
) -> DataFrame:
    """For each id divisible by `every`, find its nearest same-label embeddings and mine hard negatives for each."""
    return HardNegativeConfig().mine(
        with_vectors(read_table(spark, source_dir, "embeddings")),
        F.col("vec_id") % every == 0,
    )


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's 16-byte hex code and squared error, its label's total error, and the codebook digest.

    Null labels are grouped together. A total is null if it, or any error in it, overflows a long.
    """
    vectors = materialize(
        with_vectors(read_table(spark, source_dir, "embeddings")).select(
            "vec_id", "label", "vector"
        )
    )
    codebooks = Codebooks.train(vectors)
    codes = materialize(
        codebooks.encode(vectors)
        .drop("vector")
        .withColumn("label", record(label="label"))
    )
    label_error = F.when(F.count("error") == F.count("*"), F.try_sum("error")).alias(
        "label_error"
    )
    report = broadcast_or_salted_join(
        codes, materialize(codes.groupBy("label").agg(label_error)), ["label"]
    )
    hex_code = F.lower(F.hex("code")).alias("code")
    codebook_digest = F.lit(codebooks.digest()).alias("codebooks_sha256")
    return report.select("vec_id", hex_code, "error", "label_error", codebook_digest)


def similar_set_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's shingle count, the minimum id in its Jaccard component, and whether it has that id."""
    return HYPERMINHASH_CONFIG.components(read_table(spark, source_dir, "documents"))


JOBS = (
    document_fingerprints,
    formatted_conversations,
    toxicity_scores,
    quality_scores,
    personal_data_report,
    nearest_embeddings,
    source_mix_report,
    near_duplicate_components,
    language_model_scores,
    token_round_trip,
    hard_negative_triples,
    embedding_codes,
    similar_set_components,
)
