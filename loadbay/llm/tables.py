"""The declared schemas of the tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from loadbay.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``; fail on a missing column or type mismatch."""
    return read_parquet(spark, f"{source_dir}/{name}.parquet", SCHEMAS[name])
