"""Transcode a folder of mixed-encoding files to a single encoding."""

import codecs
import io
import posixpath
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from basketline.functions.numeric import sum_or_zero
from basketline.sources.encoding import BLOCK_BYTES, detect_encoding, write_normalized
from basketline.sources.listing import (
    ANY_CASE_CSV,
    flat_map_files,
    list_files,
    estimate_task_count,
)
from basketline.sources.scratch import materialize
from basketline.sources.storage import (
    exists,
    make_folder,
    open_input,
    open_output,
    publish,
    qualify_path,
)

TRANSCODE_RESULT_SCHEMA = {
    "file_name": "string",
    "encoding": "string",
    "lossy": "boolean",
    "out_bytes": "bigint",
    "out_sha256": "string",
}


def transcode_folder(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    target_encoding: str = "utf-8",
    source_encoding: str | None = None,
) -> DataFrame:
    """Transcode the CSV files in a folder (non-recursively) and return one status row per file.

    Strips the byte-order mark and normalizes line endings to LF. A file is flagged as `lossy` if it
    contains undecodable bytes (dropped) or characters the target encoding cannot represent
    (replaced with `?`). Tasks stream their files, so there is no file size limit.

    Each file is written to a hidden staging path and then renamed. Unless speculation is enabled,
    that path is deterministic, so a rerun overwrites partial output from an interrupted run.
    """
    source = qualify_path(spark, input_folder)
    target = qualify_path(spark, output_folder)
    codecs.lookup(target_encoding)
    if source == target:
        raise ValueError("the output folder must differ from the input folder")
    if not exists(source):
        raise FileNotFoundError(f"there is no folder {source}")

    input_files = list_files(spark, source, ANY_CASE_CSV)
    num_tasks = estimate_task_count(
        spark, *input_files.agg(count("*"), sum_or_zero("size_bytes")).first()
    )
    make_folder(target)
    # Speculative task attempts run concurrently, so each needs its own staging path.
    speculation_enabled = spark.conf.get("spark.speculation", "false").lower() == "true"

    def transcode_file(file: dict) -> Iterator[tuple]:
        file_name = posixpath.basename(file["path"])
        staging_id = (
            uuid.uuid4()
            if speculation_enabled
            else uuid.uuid5(uuid.NAMESPACE_URL, file_name)
        )
        staging_path = f"{target}/.{staging_id.hex}.partial"
        with open_input(file["location"]) as input_stream, open_output(
            staging_path
        ) as output_stream:
            fits_in_block = file["size_bytes"] <= BLOCK_BYTES
            stream = io.BytesIO(input_stream.read()) if fits_in_block else input_stream
            encoding, is_decodable = detect_encoding(stream, source_encoding)
            has_replacements, size, digest = write_normalized(
                stream, encoding, output_stream, target_encoding
            )
        publish(staging_path, f"{target}/{file_name}")
        yield file_name, encoding, has_replacements or not is_decodable, size, digest

    return materialize(
        flat_map_files(
            input_files.repartition(num_tasks), transcode_file, TRANSCODE_RESULT_SCHEMA
        )
    )
