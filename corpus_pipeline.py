"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input schema. The first stage drops null texts and texts without letters,
the third removes duplicate rows, and every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from driftlens import storage
from driftlens.llm.bpe import CompiledCodec
from driftlens.llm.documents import (
    is_held_out,
    read_text_table,
    apply_preserving_schema,
)
from driftlens.llm.language import fit_language_model, filter_by_language
from driftlens.llm.near_duplicates import drop_near_duplicates
from driftlens.llm.packing import chunk_documents, pack
from driftlens.llm.repeated_lines import remove_repeated_lines
from driftlens.llm.repeated_passages import remove_repeated_passages
from driftlens.llm.spans import apply_removals
from driftlens.llm.vocabularies import read_pieces, read_tokenizer


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the languages in the ``lang`` column."""
    model = fit_language_model(docs.filter(~is_held_out()), read_pieces())
    return apply_preserving_schema(docs, lambda texts: filter_by_language(texts, model))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines and drop any documents left empty."""
    return apply_removals(docs, remove_repeated_lines)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def deduplicate_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long duplicate passages and drop any documents left empty."""
    return apply_removals(docs, remove_repeated_passages)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and packed position."""
    chunks = chunk_documents(docs, CompiledCodec(read_tokenizer()))
    return pack(chunks.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing to Parquet between stages."""
    docs = read_text_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with storage.scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage in cleaning_stages:
            docs = storage.materialize(
                stage(spark, docs, sf_dir), storage.table_path(scratch_dir, name)
            )
        # Packing materializes its chunks, so the result does not depend on the intermediate tables.
        return final_stage(spark, docs, sf_dir)
