"""Split large CSV files at record boundaries so that they can be parsed in parallel.

Quoted fields may contain line breaks, and a task that starts mid-file cannot tell whether it is inside one, so Spark
reads the whole file in a single task. However, a block starts inside a quoted field exactly when the number of
preceding quotes is odd. Quotes are counted per block in parallel, and a running sum locates the record boundaries.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, when

from tallystar.sources.scratch import materialize, create_scratch_folder

MAX_UNSPLIT_BYTES_SETTING = "spark.tallystar.largestWholeCsvBytes"
# Splitting costs several times as much as parsing, so it is only worthwhile when a single task would take minutes.
DEFAULT_MAX_UNSPLIT_BYTES = 4 * 1024**3


def split_large_csv_files(spark: SparkSession, path: str) -> str:
    """Split the CSV files under `path` into task-sized chunks, repeating the header, and return the output folder.

    Returns `path` unchanged if every file is already small enough or is gzipped and therefore not splittable.
    Lines must end in LF or CRLF, and fields containing quotes must be quoted, as required by RFC 4180.
    """
    lines = spark.read.text(path, lineSep="\n")
    max_bytes = int(
        spark.conf.get(MAX_UNSPLIT_BYTES_SETTING, str(DEFAULT_MAX_UNSPLIT_BYTES))
    )
    if lines.filter(
        f"_metadata.file_size > {max_bytes} AND NOT endswith(_metadata.file_name, '.gz')"
    ).isEmpty():
        return path

    lines = materialize(
        lines.selectExpr(
            "md5(_metadata.file_path) AS file",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS step",
            """(octet_length(value) - octet_length(replace(value, '"'))) % 2 AS odd""",
            "value",
        )
    )
    blocks = materialize(_find_block_boundaries(lines))
    records = lines.join(blocks, ["file", "block"]).selectExpr(
        "file",
        "if(step >= first_record, block, earlier_piece) AS piece",
        "block",
        "step",
        "value",
    )
    first_block = lines.filter(r"block = 0 AND value RLIKE r'\S'")
    first_lines = first_block.groupBy("file").agg(
        min_by("value", "step").alias("value")
    )
    later_chunks = blocks.filter("block > 0 AND first_record IS NOT NULL")
    headers = later_chunks.join(first_lines, "file").selectExpr(
        "file", "block AS piece", "block", "-1L AS step", "value"
    )
    chunks = (
        records.union(headers)
        .repartition("file", "piece")
        .sortWithinPartitions("file", "piece", "block", "step")
    )
    folder = f"{create_scratch_folder(spark)}/pieces"
    output_df = chunks.selectExpr("file AS cut_file", "piece AS cut_piece", "value")
    output_df.write.partitionBy("cut_file", "cut_piece").option(
        "maxRecordsPerFile", 0
    ).text(folder, lineSep="\n")
    return folder


def _find_block_boundaries(lines: DataFrame) -> DataFrame:
    """Return each block's first record position (`first_record`, if any) and previous chunk ID (`earlier_piece`).

    A chunk is identified by the block in which its records start. Lines before a block's first record belong to the
    previous chunk.
    """
    block_stats = lines.groupBy("file", "block").agg(
        F.sum("odd").alias("odd_lines"),
        F.min("step").alias("first_step"),
        expr(
            "nullif(min(step) FILTER (WHERE odd = 1), max(step)) + 1 AS after_closing_quote"
        ),
    )
    prior_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    in_quoted_field = F.sum("odd_lines").over(prior_blocks) % 2 == 1
    first_record = when(in_quoted_field, col("after_closing_quote")).otherwise(
        col("first_step")
    )
    return block_stats.withColumn("first_record", first_record).select(
        "file",
        "block",
        "first_record",
        F.max(when(col("first_record").isNotNull(), col("block")))
        .over(prior_blocks)
        .alias("earlier_piece"),
    )
