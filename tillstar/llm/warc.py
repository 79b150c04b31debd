"""Read and write web archives (WARC) as a table of chunks.

A record has one row per payload chunk, keyed by ``record_id`` and ``chunk_no``. Archives are read
and written chunk by chunk with a running digest, so a task can process a payload of any size in
bounded memory. Each task streams its own files to or from shared storage.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    map_values,
    md5,
    nullif,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, BooleanType, MapType

from tillstar.functions.columns import named
from tillstar.llm.batches import text_slices
from tillstar.llm.text import null_to_empty
from tillstar.llm.warc_streams import (
    DIGEST_LABEL,
    PAYLOAD_DIGEST,
    read_chunks,
    write_chunks,
)
from tillstar.operators.joins import lookup_join
from tillstar.schema import BIGINT, INT, TEXT, struct_of
from tillstar.sources.file_tasks import locate
from tillstar.sources.listing import list_files
from tillstar.storage import make_folder, glob_paths, materialize

CHUNK_BYTES = 64 * 1024
MIN_REVISIT_BYTES = 100

CHUNK_SCHEMA = struct_of(
    record_id=TEXT,
    chunk_no=INT,
    is_last=BooleanType(),
    headers=MapType(TEXT, TEXT),
    http_head=BinaryType(),
    data=BinaryType(),
    bytes_so_far=BIGINT,
    digest_so_far=TEXT,
)

_PAGE_ID = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BYTES_PER_HEAD = 4096
_BYTES_PER_BATCH = 16 * 1024 * 1024
_BYTES_PER_TASK = 32 * 1024 * 1024


def build_page_chunks(
    pages: DataFrame,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Build one record per page, with a UTF-8 HTML payload, as chunks for :func:`write_archives`.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by id (nulls last)
    and then URL becomes a response record, and the rest become revisit records with no payload.
    Rows with the same id, URL and HTML produce identical records. Null HTML is treated as empty, a
    missing URL becomes ``about:blank``, and whitespace in a URL is percent-encoded. Other columns
    are ignored.
    """
    payload = col("payload")
    payloads_df = pages.select(
        named(page_id).cast("long").alias("id"),
        _target_uri(named(url)).alias("url"),
        null_to_empty(named(html)).cast("binary").alias("payload"),
    ).select(
        struct(isnull("id").alias("unnumbered"), "id", "url").alias("page"),
        sha2(payload, 256).alias("digest"),
        payload,
    )
    digests = materialize(
        payloads_df.where(length(payload) >= min_revisit_bytes).drop("payload")
    )
    originals = materialize(
        digests.groupBy("digest")
        .agg(F.min("page").alias("original"), count("*").alias("pages"))
        .where(col("pages") > 1)
    )
    payloads_df = lookup_join(
        payloads_df, originals, ["digest"], ["page"], "left", keys_like=digests
    )
    return _split_into_chunks(
        _build_records(payloads_df, captured_at or datetime.now(timezone.utc)),
        chunk_bytes,
    )


def write_archives(chunks: DataFrame, folder: str) -> int:
    """Write one ``.warc.gz`` file per non-empty partition, and return the number of records.

    A record's chunks must be consecutive within one partition, as they are in the output of
    :func:`build_page_chunks` or :func:`read_archives`. For a stored table, first repartition by
    ``record_id`` and sort by ``record_id`` and ``chunk_no``. Files are renamed into place only once
    complete, and a retried task overwrites its own output. Raises ``FileExistsError`` if the folder
    already contains archives.
    """
    spark = chunks.sparkSession
    folder = make_folder(spark, folder)
    if glob_paths(spark, f"{folder}/*.warc.gz"):
        raise FileExistsError(f"{folder} already holds archives.")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch[row_slice]
            for batch in batches
            for row_slice in text_slices(batch["data"])
        )
        rows = chain.from_iterable(sub_batch.to_pylist() for sub_batch in sub_batches)
        if first_row := next(rows, None):
            task, (file_system, path) = TaskContext.get(), locate(folder)
            temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
            with file_system.open_output_stream(
                temp_path, None, CHUNK_BYTES
            ) as archive:
                record_count = write_chunks(chain([first_row], rows), archive)
            file_system.move(
                temp_path, f"{path}/archive-{task.partitionId():06d}.warc.gz"
            )
            yield pa.record_batch({"records": [record_count]})

    projected = chunks.select(
        "record_id", "chunk_no", "is_last", "headers", "http_head", "data"
    )
    return (
        projected.mapInArrow(write_partition, "records long")
        .agg(zeroifnull(F.sum("records")))
        .first()[0]
    )


def read_archives(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under a folder as :data:`CHUNK_SCHEMA` rows.

    ``bytes_so_far`` and ``digest_so_far`` (SHA-256) cover the payload up to and including each
    chunk. An empty payload yields one empty chunk, and a folder without archives gives no rows. A
    corrupt archive or a digest mismatch fails the job.
    """
    if chunk_bytes < 1:
        raise ValueError("A chunk must hold at least one byte.")
    files = list_files(spark, folder).where(col("file_name").rlike(r"\.warc(\.gz)?\z"))
    total_bytes = files.agg(zeroifnull(F.sum("size"))).first()[0]
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    schema = to_arrow_schema(CHUNK_SCHEMA)
    rows_per_batch = _BYTES_PER_BATCH // max(chunk_bytes, _BYTES_PER_HEAD) + 1

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = chain.from_iterable(batch["file_path"].to_pylist() for batch in batches)
        chunks = chain.from_iterable(read_chunks(path, chunk_bytes) for path in paths)
        while rows := list(islice(chunks, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        files.select("file_path")
        .repartition(num_tasks)
        .mapInArrow(read_partition, CHUNK_SCHEMA)
    )


def build_record_index(chunks: DataFrame) -> DataFrame:
    """Return one row per record, with the payload size and digest taken from its last chunk.

    The columns are ``record_id, page_id, url, record_type, payload_bytes, payload_digest`` and
    ``refers_to``. A revisit gets the size, digest and page id (as ``refers_to``) of the response it
    references; these are null if that response is not in ``chunks``.
    """

    def get_header(name: str) -> Column:
        matching = map_filter("headers", lambda key, _: lower(key) == name.lower())
        return get(map_values(matching), 0)

    records = materialize(
        chunks.where("is_last").select(
            "record_id",
            get_header(_PAGE_ID).try_cast("long").alias("page_id"),
            get_header("WARC-Target-URI").alias("url"),
            get_header("WARC-Type").alias("record_type"),
            col("bytes_so_far").alias("payload_bytes"),
            col("digest_so_far").alias("payload_digest"),
            get_header("WARC-Refers-To").alias("original"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    payload_cols = ["payload_bytes", "payload_digest"]
    non_revisits = records.where(~is_revisit)
    originals = non_revisits.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    ).dropDuplicates(["original"])
    revisits = records.where(is_revisit).drop(*payload_cols)
    resolved = lookup_join(revisits, originals, ["original"], ["record_id"], "left")
    return non_revisits.unionByName(resolved, allowMissingColumns=True).drop("original")


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = replace(url, lit(char), lit(f"%{ord(char):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _record_id(page: Column) -> Column:
    """Build a name-based UUID, so revisits can reference responses and reruns give the same ids."""
    name_hash = md5(concat_ws(" ", page["id"], page["url"], "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _build_records(payloads_df: DataFrame, captured_at: datetime) -> DataFrame:
    page, original = col("page"), col("original")
    is_revisit = original.isNotNull() & (original != page)
    http_head = format_string(_HTTP_HEAD, length("payload")).cast("binary")
    body = when(is_revisit, lit(b"")).otherwise(col("payload"))
    warc_date = lit(f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": page["url"],
        _PAGE_ID: page["id"].cast("string"),
        PAYLOAD_DIGEST: concat(lit(DIGEST_LABEL), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": when(is_revisit, original["url"]),
        "WARC-Refers-To-Date": when(is_revisit, warc_date),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_head).cast("long") + length(body)).cast(
            "string"
        ),
    }
    headers = map_from_arrays(lit(list(fields)), array(*fields.values()))
    return payloads_df.select(
        _record_id(page).alias("record_id"),
        map_filter(headers, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.alias("http_head"),
        body.alias("payload"),
    )


def _split_into_chunks(records: DataFrame, chunk_bytes: int) -> DataFrame:
    last_index = greatest(ceil(length("payload") / chunk_bytes) - 1, lit(0)).cast("int")

    def build_chunk(index: Column) -> Column:
        data = substring("payload", index * chunk_bytes + 1, chunk_bytes).alias("data")
        return struct(
            index.alias("chunk_no"), (index == last_index).alias("is_last"), data
        )

    exploded_chunks = inline(transform(sequence(lit(0), last_index), build_chunk))
    return records.select("record_id", "headers", "http_head", exploded_chunks)
