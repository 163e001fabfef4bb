"""Log files dropped into a watched directory, one event per line.

``read_log_dir`` turns every file into rows (file_name, line_no, line, file_mtime): lines are split
on '\\n' only, so a CRLF file keeps its carriage returns for the parser to remove, and the file's
name and modification time come from the file source's metadata. A file is read whole as one value
because log files are small and rolled by the writer; this is what gives each line its number.
In streaming mode the file source's checkpoint records the files already read, so a restart reads
no file twice, and ``archive_dir`` moves finished files out of the watched directory.

``read_large_logs`` serves backlogs: there one file may be larger than a task can hold. ``log_file_stream``
watches a directory for such files; it gives their paths, not their lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cartflow.functions.lines import decode_utf8
from cartflow.schema import SPOOL_LINE

LINE_COLUMNS = [f.name for f in SPOOL_LINE.fields]


def _lines(files: DataFrame) -> DataFrame:
    # A final newline ends the last line; it does not start another one.
    body = F.regexp_replace(F.col("value"), r"\n\z", "")
    return files.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "line"),
    ).select(
        "file_name",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        "line",
        "file_mtime",
    )


def read_log_dir(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    glob: str = "*.log",
    max_files_per_trigger: int | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Lines of the log files under ``path`` as (file_name, line_no, line, file_mtime)."""
    if not streaming:
        files = spark.read.option("pathGlobFilter", glob).text(path, wholetext=True)
        return _lines(files)
    return _lines(_watching(spark, glob, max_files_per_trigger, archive_dir).text(path, wholetext=True))


def _watching(spark: SparkSession, glob: str, most: int | None, archive_dir: str | None) -> DataStreamReader:
    reader = spark.readStream.option("pathGlobFilter", glob)
    if most:
        reader = reader.option("maxFilesPerTrigger", str(most))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader


def log_file_stream(
    spark: SparkSession,
    path: str,
    glob: str = "*.log",
    max_files_per_trigger: int = 1000,
    archive_dir: str | None = None,
) -> DataFrame:
    """Stream the paths of the log files that appear under ``path``, without opening them."""
    reader = _watching(spark, glob, max_files_per_trigger, archive_dir).format("binaryFile")
    columns = "path string, modificationTime timestamp, length bigint, content binary"
    return reader.schema(columns).load(path).select("path")


def read_large_logs(spark: SparkSession, path: str | list[str], glob: str = "*.log") -> DataFrame:
    """Lines of log files of any size, with the columns and line numbers of ``read_log_dir``.

    ``path`` is a folder, a file or a list of them, in which ``*?[]{}`` are wildcards unless a backslash precedes them.

    Many tasks read a file, each a block of it. A line's number is its place in its block after the lines of
    all blocks before. A byte-order mark at the start of a file is removed, and empty files give no line.
    """
    text = spark.read.option("pathGlobFilter", glob).option("lineSep", "\n").text(path)
    # The row id grows by one from line to line of a block.
    lines = text.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_mtime"),
        decode_utf8(F.col("value").cast("binary")).alias("line"),
    )
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("path", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    blocks = blocks.select("path", "block", "first", F.coalesce(F.sum("lines").over(before), F.lit(0)).alias("earlier"))
    number = F.col("row") - F.col("first") + F.col("earlier") + 1
    return lines.join(blocks, ["path", "block"]).withColumn("line_no", number.cast("int")).select(*LINE_COLUMNS)


def spool_line_stream(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """Stream an export of already-split log lines (Parquet with the spool line columns)."""
    reader = spark.readStream.schema(SPOOL_LINE)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path).select(*LINE_COLUMNS)


def log_content_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream an export of whole log files (file_name, file_mtime, content) as numbered lines.

    A line ends at a line feed and nowhere else; bytes that are no UTF-8 become U+FFFD.
    """
    files = spark.readStream.schema("file_name string, file_mtime timestamp, content binary").parquet(path)
    body = F.regexp_replace(decode_utf8(F.col("content")), r"\n\z", "")
    lines = files.where(F.octet_length("content") > 0).select(
        "file_name", "file_mtime", F.posexplode(F.split(body, "\n", -1)).alias("place", "line")
    )
    return lines.withColumn("line_no", (F.col("place") + 1).cast("int")).select(*LINE_COLUMNS)
