"""Corpus jobs. Each job applies one operator to the full tables in a corpus directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.errors import JobError
from loadbay.llm.columns import word_count
from loadbay.llm.extraction.articles import with_main_text
from loadbay.llm.extraction.templates import infer_templates
from loadbay.llm.language.identify import fit_language_model, with_language
from loadbay.llm.mixing import assign_cyclic_weights, mix_to_weights
from loadbay.llm.neighbours.search import find_nearest_neighbours
from loadbay.llm.packing.best_fit import assemble_sequences, place_pieces
from loadbay.llm.packing.pieces import CONTEXT_LENGTH, tokenise_and_chunk
from loadbay.llm.pii.detect import fit_pii_tagger, with_pii_spans
from loadbay.llm.pii.patterns import PATTERN_KINDS
from loadbay.llm.quality.rules import learn_quality_rules, with_quality_verdict
from loadbay.llm.quality.statistics import with_statistics
from loadbay.llm.simhash import MAX_DISTANCE, SHINGLE_WORDS, find_near_duplicate_groups
from loadbay.llm.tables import read_corpus_table
from loadbay.llm.toxicity import fit_toxicity_model, with_toxicity
from loadbay.llm.warc.pages import (
    RESPONSE,
    REVISIT,
    extract_page_id,
    pages_to_records,
    sha1_base32,
)
from loadbay.llm.warc.source import read_warc, write_warc
from loadbay.operators.joins import join_dimension
from loadbay.sinks.folders import Folder
from loadbay.sinks.workspace import materialise, new_scratch_path

TOKENIZER_FILENAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
SOURCE_WEIGHTS = (1, 2, 3)
# Sampling favours longer documents over fragments. This word count gives a preference of 0.5.
MIN_SUBSTANTIAL_WORDS = 100


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Learn quality rules from labelled documents and flag each document as kept or rejected."""
    docs = read_corpus_table(spark, source_dir, "documents").select("doc_id", "text")
    doc_stats = materialise(with_statistics(docs).drop("text"), "statistics")
    rules = learn_quality_rules(
        doc_stats, read_corpus_table(spark, source_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_cols = ("base_failed", "kept", "rejected_by")
    return with_quality_verdict(doc_stats, rules).select(
        "doc_id", *count_cols, *verdict_cols
    )


def search_embeddings(
    spark: SparkSession, source_dir: str, query_step: int = 50, count: int = 5
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_step``."""
    vectors = read_corpus_table(spark, source_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % query_step == 0), count
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-based kinds."""
    docs = read_corpus_table(spark, source_dir, "documents")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return with_pii_spans(docs, fit_pii_tagger(docs)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(filter_spans(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def mix_sources(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Compute how many words each document contributes to a weighted mix of the sources."""
    docs = read_corpus_table(spark, source_dir, "documents")
    doc_sizes = materialise(
        docs.select("doc_id", "source", word_count().alias("size")), "sizes"
    )
    columns = (
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "copies",
        "inclusion",
    )
    return build_default_mix(doc_sizes, seed).select(*columns)


def build_default_mix(doc_sizes: DataFrame, seed: int = 0) -> DataFrame:
    """Mix documents by word count (``size``), cycling ``SOURCE_WEIGHTS`` over the sources."""
    preference = F.col("size") / (F.col("size") + MIN_SUBSTANTIAL_WORDS)
    return mix_to_weights(
        doc_sizes,
        assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        preference,
        seed=seed,
    )


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training for evaluation."""
    docs = read_corpus_table(spark, source_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document for toxicity, holding a fifth out of training for evaluation."""
    docs = read_corpus_table(spark, source_dir, "documents")
    held_out = _assign_fold(5) == 0
    labels = read_corpus_table(spark, source_dir, "labels").filter(~held_out)
    scored = with_toxicity(docs, fit_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def extract_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Infer per-host templates and extract the main text of each page."""
    pages = read_corpus_table(spark, source_dir, "pages")
    articles = with_main_text(pages, infer_templates(pages))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return articles.select("page_id", "url", "text", n_chars)


def pack_documents(
    spark: SparkSession,
    source_dir: str,
    tokenizer_file: str | None = None,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Return the corpus's sequence packing layout, with a checksum of each chunk's token ids."""
    return build_packing_layout(
        read_corpus_table(spark, source_dir, "documents"), tokenizer_file, window
    )


def build_packing_layout(
    docs: DataFrame, tokenizer_file: str | None = None, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Assign document chunks to sequences, shuffling checksums instead of token ids."""
    chunks = tokenise_and_chunk(
        docs, tokenizer_file or get_default_tokenizer_path(), END_OF_DOCUMENT_ID, window
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return place_pieces(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens"), window
    )


def build_sequences(
    spark: SparkSession,
    source_dir: str,
    tokenizer_file: str | None = None,
    window: int = CONTEXT_LENGTH,
) -> DataFrame:
    """Pack all documents into training-ready sequences of token ids."""
    docs = read_corpus_table(spark, source_dir, "documents")
    chunks = tokenise_and_chunk(
        docs, tokenizer_file or get_default_tokenizer_path(), END_OF_DOCUMENT_ID, window
    )
    return assemble_sequences(place_pieces(chunks, window), END_OF_DOCUMENT_ID, window)


def get_default_tokenizer_path() -> str:
    """Resolve the tokenizer file path from the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise JobError(
            f"name a tokenizer file, or set TOKENIZER_DIR to where {TOKENIZER_FILENAME} is"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def archive_pages(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write pages to WARC files with deduplicated payloads, then read back and list the records.

    Lengths and digests are computed from the stored payloads. Revisit records inherit them from
    the response they refer to. Each run writes to a new subdirectory of ``target_dir``.
    """
    archive_root = Folder(spark, target_dir or new_scratch_path(spark, "archives"))
    capture_dir = f"{archive_root.path}/{archive_root.new_child('capture-')}"
    pages = read_corpus_table(spark, source_dir, "pages")
    write_warc(pages_to_records(pages, min_revisit_bytes), capture_dir)

    def read_records(record_type: str, *columns: str) -> DataFrame:
        predicate = F.col("record_type") == record_type
        df = read_warc(
            spark, capture_dir, ["record_type", "other_headers", *columns], predicate
        )
        return df.withColumn("page_id", extract_page_id()).drop("other_headers")

    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": sha1_base32(F.col("payload")),
    }
    metadata = (
        read_records(RESPONSE, "record_id", "payload")
        .withColumns(payload_cols)
        .drop("payload")
    )
    responses = materialise(metadata, "responses")
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_cols
    )
    revisits = read_records(REVISIT, "refers_to").withColumnRenamed(
        "refers_to", "record_id"
    )
    resolved_revisits = join_dimension(revisits, originals.distinct(), ["record_id"])
    all_records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return all_records.select("page_id", *payload_cols, "record_type", "refers_to")


def group_near_duplicates(
    spark: SparkSession,
    source_dir: str,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_corpus_table(spark, source_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


JOBS = (
    archive_pages,
    extract_articles,
    identify_languages,
    judge_quality,
    score_toxicity,
    find_personal_data,
    group_near_duplicates,
    search_embeddings,
    mix_sources,
    pack_documents,
    build_sequences,
)
