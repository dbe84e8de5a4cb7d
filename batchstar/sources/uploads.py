"""Parse uploaded CSV files stored whole in a column. Each file's header defines its layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchstar.functions.csv_text import split_fields, split_records, unquote
from batchstar.functions.parsing import parse_columns
from batchstar.runtime import materialise
from batchstar.schemas import FEED_FIELDS


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Replace `content` with `header` (column names, null for an empty file) and `records`."""
    lines = F.col("_lines")
    return (
        uploads.withColumn("_lines", split_records(F.col("content")))
        .withColumns(
            {
                "header": F.transform(split_fields(F.get(lines, 0)), unquote),
                "records": F.slice(lines, 2, F.size(lines)),
            }
        )
        .drop("content", "_lines")
    )


def explode_records(parsed_uploads: DataFrame) -> DataFrame:
    """Explode each upload into one row per `record`, with its still-quoted `fields`.

    Both columns are null for a file without records. File sizes are heavily skewed, so records
    are repartitioned evenly before their fields are split.
    """
    return (
        parsed_uploads.select(
            "*", F.posexplode_outer("records").alias("_line", "record")
        )
        .drop("records")
        .repartition("file_id", "_line")
        .withColumn("fields", split_fields(F.col("record")))
        .drop("_line")
    )


def read_uploads(uploads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the typed feed records and the raw `record` text of those with too many fields.

    Both DataFrames keep the upload's columns. A record with more fields than its header is not
    cast, because its values may have shifted into the wrong columns. Files are parsed only once.
    """
    positions = F.array(
        *[F.array_position("header", name).cast("int") for name in FEED_FIELDS]
    )
    layout_cols = {"_positions": positions, "_width": F.size("header")}
    records = explode_records(
        parse_uploads(uploads).withColumns(layout_cols).drop("header")
    )
    raw_fields = {
        name: unquote(F.get("fields", F.col("_positions")[index] - 1))
        for index, name in enumerate(FEED_FIELDS)
    }
    fits_header = F.array_size("fields") <= F.col("_width")
    parsed_df = materialise(
        records.withColumns(
            {
                **raw_fields,
                "_fits": fits_header,
                "record": F.when(~fits_header, F.col("record")),
            }
        )
        .withColumns(parse_columns(FEED_FIELDS))
        .drop("fields", *layout_cols)
    )
    valid_df = parsed_df.where("_fits")
    malformed_df = parsed_df.where("NOT _fits")
    return valid_df.drop("_fits", "record"), malformed_df.drop("_fits", *FEED_FIELDS)
