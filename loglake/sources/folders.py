"""Readers for plain folders of log files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, size, when
from pyspark.sql.types import StructType

from loglake.functions.evaluation import let_bind, evaluate_once
from loglake.functions.json_lines import (
    field_types,
    get_extra_members,
    is_blank,
    get_member_text,
    get_plain_field,
    split_plain_line,
    parse_tagged_members,
)
from loglake.schemas import LABEL_SCHEMA, LOG_FIELDS, LOG_SCHEMA, require_same_columns
from loglake.sources.storage import literal_path

CORRUPT_LINE = "corrupt_line"
EXTRA_FIELDS_COLUMN = "further"
MAX_INFERRED_FIELDS = 1000


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read every line of the given files or folders into a ``json_line`` column."""
    return spark.read.text(list(map(literal_path, paths)), lineSep="\n").toDF(
        "json_line"
    )


def parse_json_lines(
    lines_df: DataFrame,
    extra_fields: Sequence[str] = (),
    keep_further: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each non-blank line into a row. Malformed lines yield nulls and a ``corrupt_line``.

    The output has the log fields, then ``extra_fields``, then (with ``keep_further``) a ``further``
    map of all non-log fields, which is null if there are none, and then the ``keep`` columns.

    Nearly all lines are plain, and splitting those on quotes is three times as fast as parsing
    them. The fast path and the fallback are separate steps to keep the former in generated code.
    """
    line = col("json_line")
    tokens = col("pieces")
    members = col("members")
    fields = [
        coalesce(
            get_plain_field(tokens, position), get_member_text(members, name)
        ).alias(name)
        for position, name in enumerate([*LOG_FIELDS, *extra_fields])
    ]
    if keep_further:
        extras_map = let_bind(
            get_extra_members(members), lambda extras: when(size(extras) > 0, extras)
        )
        fields.append(extras_map.alias(EXTRA_FIELDS_COLUMN))
    return (
        lines_df.filter(~is_blank(line))
        .withColumn("pieces", evaluate_once(split_plain_line(line)))
        .withColumn("members", when(tokens.isNull(), parse_tagged_members(line)))
        .withColumn(CORRUPT_LINE, when(tokens.isNull() & members.isNull(), line))
        .select(*fields, *keep, CORRUPT_LINE)
    )


def read_json_folder(
    spark: SparkSession, folder: str, infer: bool = False
) -> DataFrame:
    """Read JSON Lines logs, preserving malformed lines in ``corrupt_line``.

    With ``infer``, a first pass over the files discovers extra fields and adds them as string
    columns. The rows and their log fields are the same either way.
    """
    lines_df = read_lines(spark, folder)
    return parse_json_lines(lines_df, _infer_extra_fields(lines_df) if infer else ())


def read_parquet_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log fields of a Parquet folder. A missing field raises instead of being null."""
    path = literal_path(folder)
    if _has_files(spark, folder):
        stored_schema = spark.read.parquet(path).schema
        stored_log_schema = StructType(
            [field for field in stored_schema if field.name in LOG_FIELDS]
        )
        require_same_columns(stored_log_schema, LOG_SCHEMA, folder)
    return spark.read.schema(LOG_SCHEMA).parquet(path).select(*LOG_FIELDS)


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read address labels from a Parquet folder."""
    return spark.read.schema(LABEL_SCHEMA).parquet(literal_path(folder))


def _has_files(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder contains files, without which Spark cannot infer a schema."""
    return not spark.read.format("binaryFile").load(literal_path(folder)).isEmpty()


def _infer_extra_fields(lines_df: DataFrame) -> list[str]:
    """Return the extra field names, deduplicated because columns cannot differ by case alone."""
    fields_df = lines_df.select(inline(field_types(col("json_line"))))
    names = [
        name
        for (name,) in fields_df.select("field")
        .distinct()
        .take(MAX_INFERRED_FIELDS + 1)
    ]
    if len(names) > MAX_INFERRED_FIELDS:
        raise ValueError(
            "too many fields for a column each; keep them in a map with keep_further"
        )
    names_by_lowercase = {name.lower(): name for name in sorted(names, reverse=True)}
    return sorted(
        names_by_lowercase[name]
        for name in names_by_lowercase.keys() - {*LOG_FIELDS, CORRUPT_LINE}
    )
