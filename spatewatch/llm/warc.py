"""Read and write web pages as a sharded WARC archive that is byte-identical regardless of how Spark runs.

An archive is a folder containing ``SHARD-NUMBER.warc.gz`` files, with records sorted by URL and page ID,
and a JSON Lines ``manifest``. Each file is written to a hidden temporary path and renamed when complete.
The manifest is committed last, and readers open only the files it lists. This makes it safe for a task
to run twice and for a failed job to be rerun on the same folder.

Tasks access the folder through ``pyarrow.fs``, so it must be on a shared mount, HDFS, S3 or GCS.
"""

import gzip
import hashlib
import io
import uuid
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import count, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lag,
    length,
    lit,
    lpad,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from spatewatch.filesystem import FileSystem, literal_glob
from spatewatch.functions.draws import uniform_draw
from spatewatch.llm.batches import SLICE_BYTES, Batches, apply_to_arrays, map_batches
from spatewatch.llm.columns import text_or_empty
from spatewatch.llm.tables import join_groups, store
from spatewatch.llm.warc_records import (
    INFO,
    RESPONSE,
    CaptureKey,
    compress_record,
    record_to_row,
    build_info_record,
    build_page_record,
    read_records,
)
from spatewatch.workspace import materialize, materialize_with_metrics

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "file": pa.string(),
    }
)

# Together, these cap the number of sampled keys that a single task sorts to compute shard boundaries.
MAX_SHARDS = 20_000
_SAMPLES_PER_SHARD = 16

_HEADER_BYTES = 600
_ROW_BATCH_SIZE = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Settings for writing an archive.

    ``shard_bytes`` is the target uncompressed size per task. ``file_bytes`` caps the compressed file size
    unless a single record exceeds it. Payloads smaller than ``least_revisited_bytes`` are never deduplicated.
    """

    captured_at: datetime
    shard_bytes: int = 32 * 1024 * 1024
    file_bytes: int = 1_000_000_000
    least_revisited_bytes: int = 100
    compression_level: int = 4

    def __post_init__(self) -> None:
        if (
            self.captured_at.tzinfo is None
            or min(self.shard_bytes, self.file_bytes) < 1
        ):
            raise ValueError(
                "The capture time needs a time zone, and the sizes must be positive"
            )

    @property
    def date(self) -> str:
        return f"{self.captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"


def write_archive(
    pages: DataFrame,
    folder: str,
    layout: ArchiveLayout,
    identifier: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per row of ``pages`` and return the manifest. A completed archive is never overwritten.

    Pages are deduplicated by payload: the page with the smallest ID is stored as a response record, and
    the rest become revisit records that refer to it. Rows tied for the smallest ID are all responses, each
    with a unique record ID. Null IDs sort last. Null HTML becomes an empty payload, and null URLs and IDs
    round-trip as null. IDs must be integers, and URL characters not allowed in a header are
    percent-encoded. Other columns are ignored, and empty input produces an empty manifest.
    """
    fs = FileSystem(pages.sparkSession, folder)
    folder = fs.qualified(folder)
    if fs.exists(f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds an archive")

    normalized = pages.select(
        col(identifier).cast("long"),
        make_valid_utf8(url),
        text_or_empty(html).cast("binary"),
    )
    records = _partition_records(normalized.toDF("page_id", "url", "payload"), layout)
    manifest = map_batches(
        records,
        lambda batches: _write_shards(batches, folder, layout),
        _to_ddl(MANIFEST_SCHEMA),
    )
    with fs.scratch_beside(f"{folder}/manifest") as staging_dir:
        manifest.repartition(1).sortWithinPartitions("file").write.json(
            f"{staging_dir}/manifest"
        )
        fs.rename(f"{staging_dir}/manifest", f"{folder}/manifest")
    return read_manifest(pages.sparkSession, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_to_ddl(MANIFEST_SCHEMA)).json(
        literal_glob(f"{folder}/manifest"), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read responses and revisits as ``RECORD_SCHEMA`` rows. A file or record digest mismatch raises an error."""
    manifest, folder = read_manifest(spark, folder), FileSystem(
        spark, folder
    ).qualified(folder)
    partitioned = manifest.repartition(min(max(manifest.count(), 1), MAX_SHARDS))
    return map_batches(
        partitioned,
        lambda batches: _read_files(batches, folder),
        _to_ddl(RECORD_SCHEMA),
    )


def restore_pages(records: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for each record, resolving revisits to their original payloads."""
    records = store(records, "warc-records")
    responses = records.where(col("record_type") == RESPONSE)
    revisits = records.dropna(subset="refers_to_record")
    revisit_counts = revisits.groupBy("refers_to_record").agg(
        F.count("*").alias("members")
    )
    payloads = revisit_counts.join(
        responses.selectExpr("record_id AS refers_to_record", "payload"),
        "refers_to_record",
    )
    resolved_revisits = join_groups(
        revisits.drop("payload"), payloads, "refers_to_record"
    )
    columns = ("page_id", "url", "string(payload) AS html")
    return responses.selectExpr(*columns).union(resolved_revisits.selectExpr(*columns))


def _partition_records(pages: DataFrame, layout: ArchiveLayout) -> DataFrame:
    """Range-partition records into one sorted partition per shard, clearing revisit payloads before the sort."""
    records = pages.withColumns(
        {
            "digest": sha2("payload", 256),
            "payload_bytes": length("payload").cast("long"),
        }
    )
    # Flip the sign bit so that hex-encoded IDs sort in numeric order.
    id_hex = lpad(F.hex(col("page_id").bitwiseXOR(-(2**63))), 16, "0")
    sort_key = concat_ws(
        "\0", text_or_empty("url"), coalesce(id_hex, lit("null")), "digest"
    )
    records = records.withColumn("key", sort_key.cast("binary"))

    precedence = struct(isnull("page_id").alias("is_null"), "page_id", "url")
    metadata = materialize(records.drop("payload"))
    candidates = metadata.where(col("payload_bytes") >= layout.least_revisited_bytes)
    duplicates = candidates.groupBy("digest").agg(
        F.min(precedence).alias("original"), F.count("*").alias("members")
    )
    duplicates = duplicates.where("members > 1")

    is_revisit = col("original").isNotNull() & ~col("original.page_id").eqNullSafe(
        col("page_id")
    )
    record_bytes = when(is_revisit, 0).otherwise(col("payload_bytes")) + _HEADER_BYTES
    boundaries = _sample_shard_boundaries(
        join_groups(metadata, duplicates, "digest").select(
            "key", record_bytes.alias("bytes")
        ),
        layout,
    )
    broadcast_boundaries = pages.sparkSession.sparkContext.broadcast(boundaries)

    def assign_shards(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(broadcast_boundaries.value, key) for key in keys.to_pylist()],
            pa.int32(),
        )

    sharded = join_groups(records, duplicates, "digest").withColumns(
        {
            "shard": apply_to_arrays(assign_shards, "key", "int"),
            "original": when(is_revisit, col("original")),
            "payload": when(is_revisit, lit(b"")).otherwise(col("payload")),
        }
    )
    partitioned = sharded.repartitionById(len(boundaries) + 1, col("shard"))
    return partitioned.sortWithinPartitions("shard", "key", "url").drop(
        "key", "members"
    )


def _sample_shard_boundaries(
    record_sizes: DataFrame, layout: ArchiveLayout
) -> list[bytes]:
    """Return shard start keys, each truncated to the shortest prefix that differs from the previous sample.

    Sampling is weighted by record size and uses a hash of the key, so it is deterministic across runs.
    """
    record_sizes, metrics = materialize_with_metrics(
        record_sizes, total=coalesce(F.sum("bytes"), lit(1))
    )
    num_shards = min(-(-metrics["total"] // layout.shard_bytes), MAX_SHARDS)
    num_samples = max(num_shards * _SAMPLES_PER_SHARD, 1024)
    sampled = record_sizes.where(
        uniform_draw(col("key"), "shard")
        < col("bytes") * (num_samples / metrics["total"])
    )
    key_window = Window.orderBy("key")
    ranked = (
        sampled.groupBy("key")
        .count()
        .withColumns(
            {
                "previous": coalesce(lag("key").over(key_window), lit(b"")),
                "reached": F.sum("count").over(key_window),
                "drawn": F.sum("count").over(Window.partitionBy()),
            }
        )
    )
    # A key starts a shard if one of the evenly spaced sample quantiles falls within its rank range.
    next_quantile = (
        f"greatest(((reached - count) * {num_shards} + drawn - 1) div drawn, 1)"
    )
    boundaries = ranked.where(f"{next_quantile} * drawn < reached * {num_shards}")
    diff_positions = "filter(sequence(1, length(key)), at -> substring(key, at, 1) != substring(previous, at, 1))"
    return sorted(
        boundaries.selectExpr(f"substring(key, 1, array_min({diff_positions}))")
        .toArrow()
        .column(0)
        .to_pylist()
    )


def _write_shards(
    batches: Batches, folder: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[start : start + _ROW_BATCH_SIZE]
        for batch in batches
        for start in range(0, len(batch), _ROW_BATCH_SIZE)
    )
    for shard, rows in groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
    ):
        filenames = (f"{shard:05}-{number:05}.warc.gz" for number in count())
        file = None
        manifest_entries = []
        for capture, record in _serialize_records(rows, layout.date):
            gzip_member = compress_record(record, layout.compression_level)
            if file and file.size + len(gzip_member) > layout.file_bytes:
                manifest_entries.append(file.commit())
                file = None
            file = file or _PendingFile(folder, next(filenames), layout)
            file.add(gzip_member, capture.url)
        yield pa.RecordBatch.from_pylist(
            [*manifest_entries, file.commit()], MANIFEST_SCHEMA
        )


def _serialize_records(
    rows: Iterator[dict], date: str
) -> Iterator[tuple[CaptureKey, bytes]]:
    for (page_id, url, digest), group in groupby(
        rows, itemgetter("page_id", "url", "digest")
    ):
        for occurrence, row in enumerate(group):
            capture = CaptureKey(page_id, url, digest, occurrence)
            original = row["original"]
            original_capture = original and CaptureKey(
                original["page_id"], original["url"], digest
            )
            yield capture, build_page_record(
                capture, date, row["payload_bytes"], row["payload"], original_capture
            )


class _PendingFile:
    """An archive file staged at a hidden temporary path, unique to this attempt, until it is committed."""

    def __init__(self, folder: str, name: str, layout: ArchiveLayout):
        self._files, base_path = _resolve_filesystem(folder)
        self._hidden = f"{base_path}/.{name}.{uuid.uuid4().hex}.open"
        self._final = f"{base_path}/{name}"
        self._stream = self._files.open_output_stream(
            self._hidden, compression=None, buffer_size=SLICE_BYTES
        )
        self._entry = {"file": name, "records": 0}
        self._digest = hashlib.sha256()
        self.size = 0
        self._write(
            compress_record(
                build_info_record(name, layout.date), layout.compression_level
            )
        )

    def add(self, gzip_member: bytes, url: str | None) -> None:
        self._write(gzip_member)
        self._entry.setdefault("first_url", url)
        self._entry.update(last_url=url, records=self._entry["records"] + 1)

    def commit(self) -> dict:
        """Close the file, move it to its final path and return its manifest entry."""
        self._stream.close()
        self._files.move(self._hidden, self._final)
        return self._entry | {"bytes": self.size, "sha256": self._digest.hexdigest()}

    def _write(self, gzip_member: bytes) -> None:
        self._stream.write(gzip_member)
        self._digest.update(gzip_member)
        self.size += len(gzip_member)


class _HashingReader(io.RawIOBase):
    """A stream wrapper that computes the SHA-256 digest of all bytes read."""

    def __init__(self, stream: pa.NativeFile):
        self._stream = stream
        self.digest = hashlib.sha256()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        bytes_read = self._stream.readinto(buffer)
        self.digest.update(memoryview(buffer)[:bytes_read])
        return bytes_read


def _read_files(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    fs, base_path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with fs.open_input_stream(
            f"{base_path}/{entry['file']}", compression=None
        ) as stream:
            reader, rows, buffered_bytes = _HashingReader(stream), [], 0
            for headers, block in read_records(
                gzip.GzipFile(fileobj=io.BufferedReader(reader, SLICE_BYTES))
            ):
                if headers["warc-type"] != INFO:
                    rows.append(record_to_row(headers, block) | {"file": entry["file"]})
                    buffered_bytes += len(block) + _HEADER_BYTES
                if buffered_bytes > SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if reader.digest.hexdigest() != entry["sha256"]:
            raise ValueError(f"{entry['file']} is not the file that the manifest lists")
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).toDDL()


def _resolve_filesystem(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(quote(folder, safe=":/@"))
