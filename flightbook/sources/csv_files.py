"""Read and write CSV exports as numbered lines of text.

Spark's CSV reader drops blank lines and tolerates malformed quoting, so it cannot account for every
line. Files are therefore read as text, into the `extract_lines` schema.

For each entity, an export directory contains a file `<entity>.csv` or a subdirectory `<entity>` (or
`entity=<entity>`) of files. A large file may be split into chunks, each stored under
`file=<name>/first_line=<number>`, so that no single task has to write all of it.
"""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.sql_text import exprs, literal
from flightbook.sources.folders import Folder
from flightbook.sources.schemas import get_schema_ddl
from flightbook.sources.scratch import materialize
from flightbook.sources.tables import create_literal_table

LINES_PER_CHUNK = 250_000

_CHUNK_PATH_PATTERN = literal(r"/file=([^/]*)/first_line=(-?[0-9]+)/[^/]*\z")
_FILE_SPLIT_KEYS = ["file_path", "file_block_start"]

# Text containing a line break cannot be written as one line. Escape it and write it as an
# unterminated quoted field, so it is read back as a single malformed line.
_SINGLE_LINE_SQL = r"""CASE
    WHEN contains(line_text, '\r') OR contains(line_text, '\n')
    THEN '"' || replace(replace(replace(line_text, '"', '""'), '\r', '\\r'), '\n', '\\n')
    ELSE coalesce(line_text, '')
END"""


def write_export(
    lines_df: DataFrame, export_dir: str, lines_per_piece: int = LINES_PER_CHUNK
) -> None:
    """Write numbered lines as chunked text files in a new export directory."""
    chunk_index_expr = f"floor((line_no - 1) / {lines_per_piece})"
    partition_columns = ["entity", "file", "first_line"]
    (
        lines_df.selectExpr(
            "entity",
            "replace(url_encode(file_name), '%', '~') AS file",
            f"min(line_no) OVER (PARTITION BY entity, file_name, {chunk_index_expr}) AS first_line",
            "line_no",
            f"{_SINGLE_LINE_SQL} AS value",
        )
        .sortWithinPartitions(*partition_columns, "line_no")
        .drop("line_no")
        .write.partitionBy(*partition_columns)
        .text(export_dir)
    )


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file path and split offset."""
    return text_df.selectExpr(
        "value AS line_text", *(f"_metadata.{name}" for name in _FILE_SPLIT_KEYS)
    )


def number_lines(lines_df: DataFrame, entity: str) -> DataFrame:
    """Add file names and line numbers to the output of `with_split_metadata`, without sorting it.

    The first pass counts the lines in each file split. The second adds each line's offset within
    its split to the line count of the preceding splits. If Spark splits the files differently on
    the second pass, the job fails rather than misnumbering lines. Setting a fixed
    `spark.sql.files.minPartitionNum` prevents this.
    """
    indexed_df = lines_df.selectExpr("*", "monotonically_increasing_id() AS position")
    path_prefix_pattern = literal(rf"\A(?:.*/(?:entity=)?{entity}/|.*/)")
    file_name_expr = f"""CASE
        WHEN file_path RLIKE {_CHUNK_PATH_PATTERN}
        THEN url_decode(translate(replace(replace(regexp_extract(file_path, {_CHUNK_PATH_PATTERN}, 1),
            '__HIVE_DEFAULT_PARTITION__', ''), '%25', '%'), '~', '%'))
        ELSE url_decode(replace(regexp_replace(file_path, {path_prefix_pattern}, ''), '+', '%2B'))
    END"""
    first_line_expr = f"coalesce(try_cast(regexp_extract(file_path, {_CHUNK_PATH_PATTERN}, 2) AS BIGINT), 1)"
    cumulative_lines_expr = (
        "sum(line_count) OVER (PARTITION BY file_path ORDER BY file_block_start)"
    )
    splits_df = (
        indexed_df.groupBy(*_FILE_SPLIT_KEYS)
        .agg(*exprs("min(position) AS first_position", "count(*) AS line_count"))
        .selectExpr(
            "*",
            f"{file_name_expr} AS file_name",
            f"{first_line_expr} + {cumulative_lines_expr} - line_count AS first_line_no",
        )
    )
    line_no_expr = """IF(position - first_position BETWEEN 0 AND line_count - 1,
        first_line_no + position - first_position,
        raise_error('the files changed, or were split differently, while they were being read'))"""
    return indexed_df.join(
        materialize(splits_df, "splits"), _FILE_SPLIT_KEYS, "left"
    ).selectExpr(
        "file_name",
        f"{line_no_expr} AS line_no",
        f"{literal(entity)} AS entity",
        "line_text",
    )


def read_export(spark: SparkSession, export_dir: str, entity: str) -> DataFrame:
    """Read an entity's files as numbered lines, or return an empty DataFrame if it has no files."""
    names = Folder(spark, export_dir).names()
    if not names:
        raise FileNotFoundError(f"there is no export at {export_dir}")
    accepted_names = (entity, f"entity={entity}", f"{entity}.csv")
    paths = [f"{export_dir}/{name}" for name in names if name in accepted_names]
    if not paths:
        return create_literal_table(spark, [], get_schema_ddl("extract_lines"))
    return number_lines(
        with_split_metadata(spark.read.text(paths, recursiveFileLookup=True)), entity
    )
