"""Predefined corpus queries. Each takes a SparkSession and the directory containing the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from driftlens import storage
from driftlens.llm import bpe
from driftlens.llm.documents import is_held_out, read_text_table, with_struct_fields
from driftlens.llm.exact_duplicates import mark_exact_duplicates
from driftlens.llm.language import fit_language_model, identify_languages
from driftlens.llm.main_text import extract_main_text
from driftlens.llm.near_duplicates import mark_near_duplicates
from driftlens.llm.packing import chunk_documents, pack
from driftlens.llm.quality import fit_quality_model, score_quality
from driftlens.llm.repeated_lines import remove_repeated_lines
from driftlens.llm.repeated_passages import remove_repeated_passages
from driftlens.llm.vocabularies import read_pieces, read_tokenizer


def packing_plan(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed 1024-token sequences and its checksum."""
    chunks_df = chunk_documents(
        read_text_table(spark, sf_dir), bpe.CompiledCodec(read_tokenizer(tokenizer))
    )
    return pack(chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document with a model trained on the non-held-out labels."""
    docs = read_text_table(spark, sf_dir)
    labels = spark.read.parquet(storage.table_path(sf_dir, "labels")).filter(
        ~is_held_out()
    )
    scored_df = score_quality(docs, fit_quality_model(docs, labels))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(
    spark: SparkSession, sf_dir: str, pieces: str | None = None
) -> DataFrame:
    """Predict the language of every document with a model trained on all non-held-out documents."""
    docs = read_text_table(spark, sf_dir)
    model = fit_language_model(docs.filter(~is_held_out()), read_pieces(pieces))
    predictions_df = identify_languages(docs, model)
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages_df = read_text_table(spark, sf_dir, "pages")
    texts_df = pages_df.select(
        "page_id", "url", extract_main_text("html").alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def token_round_trips(
    spark: SparkSession, sf_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    codec = bpe.BytePairCodec(read_tokenizer(tokenizer))
    docs = with_struct_fields(
        read_text_table(spark, sf_dir), bpe.round_trip("text", codec)
    )
    return docs.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the largest id and the size of each document's exact-duplicate group."""
    digest = sha2(coalesce("text", lit("")), 256)
    marked_df = mark_exact_duplicates(
        read_text_table(spark, sf_dir).withColumn("text_sha256", digest)
    )
    return marked_df.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the smallest id in each document's connected component of near duplicates."""
    marked_df = mark_near_duplicates(read_text_table(spark, sf_dir))
    is_kept = col("doc_id").eqNullSafe(col("component_id"))
    return marked_df.select(
        "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
    )


def texts_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long passages and return each document's remaining text and removed spans."""
    return _summarize_removals(remove_repeated_passages(read_text_table(spark, sf_dir)))


def texts_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines and return each document's remaining text and removed spans."""
    return _summarize_removals(remove_repeated_lines(read_text_table(spark, sf_dir)))


def _summarize_removals(docs: DataFrame) -> DataFrame:
    zero = lit(0).cast("long")
    removed_chars = aggregate(
        "removed", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return docs.select(
        "doc_id", "text", "removed", removed_chars.alias("removed_chars")
    )
