"""Read, parse and write headerless ``::``-delimited text exports of ratings and the movie catalogue.

Spark's CSV reader isn't suitable: quotes in titles are literal data, and each rejected line needs a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.functions.text import split_fixed
from halfstar.functions.validity import is_epoch_seconds, is_half_star
from halfstar.schemas import RATING_COLUMNS
from halfstar.sources.outputs import Table

# Line formats: user_id::movie_id::rating::ts and movie_id::title::genres.
FIELD_SEPARATOR = "::"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_INTEGER = r"[ \t]*[0-9]{1,18}[ \t]*"
_DECIMAL = r"[ \t]*[0-9]+(?:\.[0-9]+)?[ \t]*"
_RATING_LINE = FIELD_SEPARATOR.join([_INTEGER, _INTEGER, _DECIMAL, _INTEGER])
_BLANK = r"[ \t]*"
_UNBOUNDED_PARTITIONS = 2**31 - 1


def select_line_columns(text_files: DataFrame) -> DataFrame:
    """Select ``file_name`` and ``line_text`` from a batch or streaming text source."""
    return text_files.select(
        F.col("_metadata.file_name"), F.col("value").alias("line_text")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, directory or glob of UTF-8 text as ``(file_name, line_text)``."""
    return select_line_columns(spark.read.text(str(path)))


def read_ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Like :func:`read_lines`, with a ``place`` sort key that gives the original line order regardless of splits."""
    order = F.expr(
        "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id() AS serial)"
    )
    return spark.read.text(str(path)).select(
        "_metadata.file_name", F.expr("value AS line_text"), order.alias("place")
    )


def export_lines(lines: DataFrame, path: str) -> str:
    """Write ``line_text`` as text files that round-trip unchanged, and return their directory under ``path``."""
    table = Table(lines.sparkSession, path, file_format="text")
    table.replace(prepare_text_output(lines), maxRecordsPerFile=0)
    return table.current_folders()[0]


def prepare_text_output(lines: DataFrame) -> DataFrame:
    """Prepare ``line_text`` for the text writer so that it round-trips unchanged. Assumes one file per partition."""
    text = F.col("line_text")
    # Readers strip one byte order mark (BOM) at the start of a file, so a first line that begins with one needs two.
    is_first_line = F.monotonically_increasing_id() == F.shiftleft(
        F.spark_partition_id().cast("bigint"), 33
    )
    bom = F.when(
        F.col("starts_file") & text.startswith(BYTE_ORDER_MARK), BYTE_ORDER_MARK
    ).otherwise("")
    # This coalesce preserves the partitioning. Without it, Spark evaluates the first-line flag over a whole local
    # relation before splitting it into partitions.
    partitioned = lines.coalesce(_UNBOUNDED_PARTITIONS)
    return partitioned.withColumn("starts_file", is_first_line).select(
        F.concat(bom, text).alias("value")
    )


def parse_rating_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse rating lines into accepted and rejected rows. Every input line ends up in exactly one of the two.

    Accepted rows have the four typed columns in place of ``line_text``. Rejected rows keep it and get the first
    ``reason`` that applies: blank, field_count, bad_number, bad_rating or bad_ts.
    """
    text = F.col("line_text")
    fields = {
        name: _extract_field(text, position).try_cast(
            "double" if name == "rating" else "bigint"
        )
        for position, name in enumerate(RATING_COLUMNS, start=1)
    }
    invalid_value_reason = F.when(~is_half_star(fields["rating"]), "bad_rating").when(
        ~is_epoch_seconds(fields["ts"]), "bad_ts"
    )
    reason = (
        F.when(_is_full_match(text, _RATING_LINE), invalid_value_reason)
        .when(_is_blank(text), "blank")
        .when(
            F.size(F.split(text, FIELD_SEPARATOR)) != len(RATING_COLUMNS), "field_count"
        )
        .otherwise("bad_number")
    )
    accepted = lines.where(reason.isNull()).withColumns(fields).drop("line_text")
    return accepted, lines.withColumn("reason", reason).where(F.isnotnull("reason"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Parse ``movie_id``, ``title`` and ``genres`` from each line. The id is null unless it is an unsigned integer."""
    id_text, title, genres = split_fixed(F.col("line_text"), FIELD_SEPARATOR, 3)
    movie_id = F.when(_is_full_match(id_text, _INTEGER), id_text.try_cast("bigint"))
    return lines.withColumns({"movie_id": movie_id, "title": title, "genres": genres})


def get_rejected_movie_lines(lines: DataFrame) -> DataFrame:
    """Return the catalogue lines without a valid movie id, with a ``reason`` of blank or bad_id."""
    reason = F.when(_is_blank(F.col("line_text")), "blank").otherwise("bad_id")
    return (
        parse_movie_lines(lines)
        .where(F.isnull("movie_id"))
        .select(*lines.columns, reason.alias("reason"))
    )


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def _is_blank(text: Column) -> Column:
    return text.isNull() | _is_full_match(text, _BLANK)


def _extract_field(text: Column, position: int) -> Column:
    """Extract a field from a well-formed line, using substring search to avoid another regular expression."""
    return F.substring_index(
        F.substring_index(text, FIELD_SEPARATOR, position), FIELD_SEPARATOR, -1
    )
