"""Write web pages to dictionary-compressed WARC files, and read them back.

Executors open the files through ``pyarrow.fs``, so the folder may be on HDFS, in an object store or
on a shared mount.
"""

import base64
import hashlib
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from railhouse.llm import warc_format
from railhouse.llm.columns import bounded_sample, sanitize_text
from railhouse.llm.execution import map_slices
from railhouse.llm.warc_format import Record
from railhouse.operators.joins import skew_join
from railhouse.scratch import materialize_parquet
from railhouse.sources.filesystem import Folder

MANIFEST = "manifest.parquet"

_MANIFEST_SCHEMA = "file string, records long, bytes long"
_RECORD_SCHEMA = (
    "file string, record_id string, record_type string, page_id long, url string, date string, "
    "payload_digest string, refers_to_record string, payload_bytes long, payload binary"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PLACEHOLDER_URL = "about:invalid"
_URL_SAFE_CHARACTERS = "%/:=&?~#+!$,;'@()*[]"

# Train the dictionary on record prefixes, where headers and page boilerplate repeat.
_SAMPLED_BYTES = 16 << 10
_READ_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    max_file_bytes: int = 1 << 30,
    dictionary_bytes: int = 112 << 10,
    max_sample: int = 1_000,
    level: int = 3,
) -> DataFrame:
    """Write a record for each row of ``pages(page_id, url, html)`` into a new folder.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the largest
    ``page_id`` becomes the response and the others revisits. Smaller payloads are always responses.
    The dictionary is trained on at most ``max_sample`` records, and embedded in every file.

    Returns the manifest of ``file``, ``records`` and ``bytes``, which is committed to the folder
    last. Orphaned files from failed tasks are not listed in it, so ``read_archives`` ignores them.

    Null html is an empty payload, and a null url is written as ``about:invalid``; characters not
    allowed in a URI are percent-encoded. Null ids sort first. Among duplicate rows, one becomes the
    response. An empty table produces no files, and other columns are ignored.
    """
    spark = pages.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        sanitize_text("html").cast("binary").alias("payload"),
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    prefixes_df = captures.withColumn(
        "payload", F.substring("payload", 1, _SAMPLED_BYTES)
    )
    sample = (
        bounded_sample(prefixes_df, max_sample, "page_id", "url").toArrow().to_pylist()
    )
    records = [
        _build_warcinfo_record("sample", date),
        *(_build_response_record(page, date) for page in sample),
    ]
    serialised = [record.serialised() for record in records]
    dictionary = warc_format.train_dictionary(serialised, dictionary_bytes, level)

    writer = _ArchiveWriter(
        _folder_uri(target), date, dictionary, level, max_file_bytes
    )
    manifest = map_slices(
        _deduplicate_payloads(captures, revisit_from_bytes),
        writer.write,
        _MANIFEST_SCHEMA,
    )
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return _read_manifest(spark, folder)


def read_archives(
    spark: SparkSession, folder: str, with_payloads: bool = True
) -> DataFrame:
    """Read the response and revisit records from the files listed in a folder's manifest.

    Files are streamed in parallel. A payload that does not match its digest, or a file with fewer
    records than the manifest lists, is an error. A revisit has no payload and no ``payload_bytes``
    of its own; see ``resolve_revisits``.
    """
    uri = _folder_uri(Folder(spark, folder))
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for entry in _iter_rows(batches):
            for row in _read_file(uri, entry["file"], entry["records"]):
                rows.append(row if with_payloads else row | {"payload": None})
                size += 512 + (row["payload_bytes"] or 0)
                if size >= _READ_BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    manifest = _read_manifest(spark, folder)
    num_partitions = min(
        max(manifest.count(), 1), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return map_slices(
        manifest.repartition(num_partitions), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its response for the payload, size and page id (as ``refers_to``)."""
    records = materialize_parquet(records)
    responses = records.where("record_type = 'response'")
    originals = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload",
    )
    revisits = records.where("record_type = 'revisit'").drop("payload_bytes", "payload")
    resolved = skew_join(revisits, originals, "refers_to_record", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _deduplicate_payloads(captures: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Return the responses with their payloads, and the revisits with their ``original``.

    A revisit needs no payload, so payloads are never joined. An aggregation keeps one per digest,
    dropping duplicates map-side before the shuffle.
    """
    is_large = F.length("payload") >= revisit_from_bytes
    large_df = captures.where(is_large).withColumns(
        {"sha1": F.unhex(F.sha1("payload")), "check": F.xxhash64("payload")}
    )
    # The second hash guards against crafted SHA-1 collisions.
    dedup_keys = ["check", "sha1"]
    canonical_page = F.max(F.struct("page_id", "url", "payload")).alias("page")
    responses = (
        large_df.groupBy(*dedup_keys)
        .agg(canonical_page)
        .selectExpr("page.*", "true AS is_original")
    )
    if revisit_from_bytes > 0:
        responses = responses.unionByName(
            captures.where(~is_large), allowMissingColumns=True
        )

    capture = F.struct("page_id", "url", F.monotonically_increasing_id().alias("row"))
    metadata_df = materialize_parquet(
        large_df.select(
            *dedup_keys, capture.alias("page"), F.length("payload").alias("size")
        )
    )
    originals = metadata_df.groupBy(*dedup_keys).agg(
        F.max("page").alias("original"), F.count("*").alias("n")
    )
    revisits = skew_join(metadata_df, originals.where("n > 1"), dedup_keys).where(
        "page.row <> original.row"
    )
    revisits = revisits.select("page.page_id", "page.url", "sha1", "size", "original")
    return responses.unionByName(revisits, allowMissingColumns=True)


@dataclass(frozen=True)
class _ArchiveWriter:
    uri: str
    date: str
    dictionary: bytes
    level: int
    max_file_bytes: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a task's records. File names include the attempt id, so retries never overwrite."""
        fs, root = FileSystem.from_uri(self.uri)
        compress = warc_format.record_compressor(self.dictionary, self.level).compress
        task = TaskContext.get()
        records = (
            (
                _build_revisit_record(row, self.date)
                if row["original"]
                else _build_response_record(row, self.date)
            )
            for row in _iter_rows(batches)
        )
        for file_index, first_record in enumerate(records):
            name = f"pages-{task.partitionId():05d}-{task.taskAttemptId()}-{file_index:03d}.warc.zst"
            temp_path = f"{root}/.{name}.open"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=1 << 20
            ) as archive:
                size = archive.write(warc_format.dictionary_frame(self.dictionary))
                size += archive.write(
                    compress(_build_warcinfo_record(name, self.date).serialised())
                )
                for record_count, record in enumerate(
                    chain([first_record], records), 1
                ):
                    size += archive.write(compress(record.serialised()))
                    if size >= self.max_file_bytes:
                        break
            fs.move(temp_path, f"{root}/{name}")
            yield pa.record_batch(
                {"file": [name], "records": [record_count], "bytes": [size]}
            )


def _build_warcinfo_record(file_name: str, date: str) -> Record:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return Record(fields, b"software: railhouse\r\nformat: WARC File Format 1.1\r\n")


def _build_response_record(page: dict, date: str) -> Record:
    payload = page["payload"]
    digest = _base32(hashlib.sha1(payload).digest())
    record_id = (
        _response_record_id(page, digest, date)
        if page.get("is_original")
        else uuid.uuid4()
    )
    fields = _capture_fields("response", record_id, page, digest, date)
    return Record(fields, _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + payload)


def _build_revisit_record(page: dict, date: str) -> Record:
    original = page["original"]
    digest = _base32(page["sha1"])
    fields = _capture_fields("revisit", uuid.uuid4(), page, digest, date) | {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_response_record_id(original, digest, date).urn}>",
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return Record(fields, _HTTP_HEADER_TEMPLATE.format(page["size"]).encode())


def _capture_fields(
    record_type: str, record_id: uuid.UUID, page: dict, digest: str, date: str
) -> dict:
    return {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }


def _response_record_id(page: dict, digest: str, date: str) -> uuid.UUID:
    """Return a deterministic id for a payload's response, so its revisits can derive it too."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{page['url']} {page['page_id']} {digest} {date}"
    )


def _target_uri(url: str | None) -> str:
    return _PLACEHOLDER_URL if url is None else quote(url, safe=_URL_SAFE_CHARACTERS)


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _read_file(uri: str, name: str, expected_count: int) -> Iterator[dict]:
    fs, root = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{root}/{name}") as archive:
        for fields, block in warc_format.read_records(archive):
            if fields["warc-type"] not in ("response", "revisit"):
                continue
            url = fields["warc-target-uri"]
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            payload = (
                block.partition(b"\r\n\r\n")[2]
                if fields["warc-type"] == "response"
                else None
            )
            if (
                payload is not None
                and _base32(hashlib.sha1(payload).digest()) != digest
            ):
                raise ValueError(
                    f"A payload in {name} does not match its digest {digest}"
                )
            expected_count -= 1
            yield {
                "file": name,
                "record_id": fields["warc-record-id"],
                "record_type": fields["warc-type"],
                "page_id": int(fields["page-id"]) if "page-id" in fields else None,
                "url": None if url == _PLACEHOLDER_URL else url,
                "date": fields["warc-date"],
                "payload_digest": digest,
                "refers_to_record": fields.get("warc-refers-to"),
                "payload_bytes": None if payload is None else len(payload),
                "payload": payload,
            }
    if expected_count:
        raise ValueError(
            f"{name} lacks {expected_count} of the records that the manifest lists"
        )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def _folder_uri(folder: Folder) -> str:
    return quote(folder.absolute_path, safe="/:@")
