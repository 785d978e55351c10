"""The feature CSV: ``image,label,0,...,4095`` for training and ``image,0,...,4095`` for tests.

Fields are split at every comma; nothing is quoted or trimmed. A line is handled as one string and
one array, because thousands of real columns would push Spark out of code generation.
"""

import posixpath
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    split,
    substring_index,
    try_url_decode,
    url_encode,
    when,
)

from driftlens import storage
from driftlens.constants import CLASS_COUNT, FEATURE_COUNT
from driftlens.functions.udfs import arrow_slice_udf
from driftlens.session import ship_package, wide_rows
from driftlens.sources.outputs import STATUS_GOOD, write_lines
from driftlens.sources.tables import SCHEMAS, chunked_reader, read_repartitioned

_NUMBER_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
# Fast path for the common format: cheap to match and cannot overflow, so validation needs no cast.
_SMALL_NUMBER_PATTERN = r"[0-9]\.?+[0-9]{0,20}+(?:[eE]-[0-9]++)?+"

_DELIMITER_PATTERN = r"[,\n\r]"
_CHECKSUM_SUFFIX_LENGTH = 17


@dataclass(frozen=True)
class FeatureCsv:
    """A feature CSV layout, with methods to validate, parse and write its lines."""

    labelled: bool
    length: int = FEATURE_COUNT
    classes: int = CLASS_COUNT

    @property
    def leading_fields(self) -> list[str]:
        return ["image", "label"] if self.labelled else ["image"]

    def status(self, text: Column) -> Column:
        """Return ``good`` for a valid line, otherwise its first validation error."""
        line = _strip_carriage_return(text)
        field_count = octet_length(text) - octet_length(replace(text, lit(","))) + 1
        label_in_range = lit(True)
        if self.labelled:
            label_in_range = (
                _parse_label(text).between(0, self.classes - 1).eqNullSafe(True)
            )
        values = self._values(text)
        all_finite = (array_min(values) > float("-inf")) & (
            array_max(values) < float("inf")
        )
        return (
            when(
                label_in_range & text.rlike(self._pattern(_SMALL_NUMBER_PATTERN)),
                STATUS_GOOD,
            )
            .when(text.isNull() | (line == ""), "blank")
            .when(substring_index(line, ",", 1) == "image", "header")
            .when(field_count != len(self.leading_fields) + self.length, "field_count")
            .when(text.startswith(","), "no_image")
            .when(~label_in_range, "bad_label")
            .when(text.rlike(self._pattern(_NUMBER_PATTERN)) & all_finite, STATUS_GOOD)
            .otherwise("bad_value")
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Add a ``status`` to each line, parsing valid ones and keeping others in ``bad_text``."""
        text = col("line_text")
        is_valid = col("status") == STATUS_GOOD
        parsed_cols = [
            when(is_valid, field).alias(name)
            for name, field in self._fields(text).items()
        ]
        return lines_df.withColumn("status", self.status(text)).select(
            "line_id",
            "source_file",
            "status",
            *parsed_cols,
            when(~is_valid, text).alias("bad_text"),
        )

    def good_lines(self, lines_df: DataFrame) -> DataFrame:
        """Return valid lines as ``line_id, image[, label], features``, for read-only jobs."""
        text = col("line_text")
        parsed_cols = [field.alias(name) for name, field in self._fields(text).items()]
        return lines_df.filter(self.status(text) == STATUS_GOOD).select(
            "line_id", *parsed_cols
        )

    def write(self, df: DataFrame, folder: str) -> None:
        """Overwrite ``folder`` with ``image[, label], features`` CSV files, each with a header."""
        escaped_df = df.withColumn("image", escape_name(col("image")))
        line = concat_ws(",", *self.leading_fields, _joined("features"))
        header = ",".join([*self.leading_fields, *map(str, range(self.length))])
        with wide_rows(df.sparkSession):
            write_lines(escaped_df.select(line.alias("csv_line")), header, folder)

    def _pattern(self, number_pattern: str) -> str:
        label_pattern = ",[0-9]++" if self.labelled else ""
        return rf"\A(?!image,)[^,]++{label_pattern}(?:,{number_pattern}){{{self.length}}}+\r?\z"

    def _fields(self, text: Column) -> dict[str, Column]:
        fields = {"image": unescape_name(substring_index(text, ",", 1))}
        if self.labelled:
            fields["label"] = _parse_label(text)
        return fields | {"features": self._values(text)}

    def _values(self, text: Column) -> Column:
        fields = split(_strip_carriage_return(text), ",")
        return F.slice(fields, len(self.leading_fields) + 1, self.length).try_cast(
            "array<float>"
        )


TRAIN_CSV = FeatureCsv(labelled=True)
TEST_CSV = FeatureCsv(labelled=False)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lines of a CSV file or folder as ``line_id, source_file, line_text``.

    If ``train.csv`` or ``test.csv`` is missing, fall back to the ``train_lines`` or ``test_lines``
    table in the same folder.
    """
    if storage.exists(spark, path):
        ship_package(spark)
        return with_line_ids(_select_line_columns(spark.read.text(path, lineSep="\n")))
    folder, file_name = posixpath.split(path)
    table_name = file_name.removesuffix(".csv") + "_lines"
    if table_name in SCHEMAS and storage.exists(
        spark, storage.table_path(folder, table_name)
    ):
        return read_repartitioned(spark, folder, table_name)
    raise FileNotFoundError(f"there is no feature CSV at {path}")


def stream_lines(
    spark: SparkSession, folder: str, chunk_bytes: int | None = None
) -> DataFrame:
    """Stream a folder of CSV files as ``source_file, line_text``, in size-limited micro-batches."""
    return _select_line_columns(
        chunked_reader(spark, chunk_bytes).text(folder, lineSep="\n")
    )


def with_line_ids(lines_df: DataFrame) -> DataFrame:
    """Add a unique ``line_id`` if missing. IDs are stable for the same files and scan settings."""
    if "line_id" in lines_df.columns:
        return lines_df
    return lines_df.select(monotonically_increasing_id().alias("line_id"), "*")


def escape_name(name: Column) -> Column:
    """URL-encode a name and append a checksum, unless it is already safe to use as a CSV field.

    The checksum lets readers distinguish an escaped name from one that only looks URL-encoded.
    """
    encoded = url_encode(name)
    is_safe = ~name.rlike(_DELIMITER_PATTERN) & (unescape_name(name) == name)
    return when(is_safe, name).otherwise(concat(encoded, _checksum_suffix(encoded)))


def unescape_name(field: Column) -> Column:
    """Invert ``escape_name`` exactly. Names from externally produced CSVs are left unchanged."""
    encoded = left(field, F.length(field) - _CHECKSUM_SUFFIX_LENGTH)
    return coalesce(
        when(field.endswith(_checksum_suffix(encoded)), try_url_decode(encoded)), field
    )


def _checksum_suffix(encoded: Column) -> Column:
    return left(concat(lit("~"), md5(encoded)), lit(_CHECKSUM_SUFFIX_LENGTH))


@arrow_slice_udf("string")
def _joined(vectors: pa.Array) -> pa.Array:
    """Format values as the shortest round-trip decimals. Arrow does this much faster than Java."""
    return pc.binary_join(vectors.cast(pa.list_(pa.string())), ",")


def _select_line_columns(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS source_file", "value AS line_text"
    )


def _strip_carriage_return(text: Column) -> Column:
    return when(text.endswith("\r"), left(text, F.length(text) - 1)).otherwise(text)


def _parse_label(text: Column) -> Column:
    prefix = substring_index(text, ",", 2)
    return regexp_extract(prefix, r",([0-9]++)\z", 1).try_cast("int")
