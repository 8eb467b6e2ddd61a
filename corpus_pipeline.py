"""Five-stage pipeline that turns raw documents into a packing layout for training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
Every stage except the last returns the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.llm.columns import word_count
from loadbay.llm.jobs import build_packing_layout, build_default_mix
from loadbay.llm.language.identify import (
    UNDETERMINED,
    fit_language_model,
    with_language,
)
from loadbay.llm.mixing import explode_copies
from loadbay.llm.pii.detect import fit_pii_tagger, redact_pii
from loadbay.llm.simhash import drop_near_duplicates
from loadbay.llm.tables import read_corpus_table
from loadbay.sinks.workspace import materialise

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Low enough that a document split evenly between two languages still passes.
MIN_LANGUAGE_SCORE = 0.4

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no labelled language.

    Documents without a ``lang`` label are classified too. If none is labelled, all are dropped.
    """
    _use_small_batches(spark)
    scored_df = with_language(docs.select(*DOCUMENT_COLUMNS), fit_language_model(docs))
    is_identified = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return scored_df.filter(is_identified).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id in each group."""
    _use_small_batches(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. Null text stays null."""
    _use_small_batches(spark)
    redacted_df = redact_pii(docs.select(*DOCUMENT_COLUMNS), fit_pii_tagger(docs))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the source weights, emitting each document 0 to 3 times with its original id."""
    sized_df = docs.select(*DOCUMENT_COLUMNS, word_count().alias("size"))
    return explode_copies(build_default_mix(sized_df)).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row a sequence position, including duplicates and empty texts."""
    _use_small_batches(spark)
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_by_source),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materialising each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless it is already configured.

    Python workers are reused across stages and retain the memory their largest batch needed.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")
