"""Store web archives as seekable Zstandard bundles of WARC records, with a record index."""

import datetime
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from market_series.llm import seekable_zstd, warc_records
from market_series.llm.common.batches import map_tuples, chunk_by_size
from market_series.llm.common.groups import with_group_aggregates
from market_series.llm.common.inputs import deduplicate_by_id
from market_series.llm.common.staging import StageFunction, staging
from market_series.operators.partitioning import get_shuffle_partitions
from market_series.sources.folders import Folder

MIN_REVISIT_BYTES = 1000
FRAME_BYTES = 256 << 10
BUNDLE_BYTES = 64 << 20

_INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)


class WarcArchive:
    """A folder with `bundles/*.warc.zst` and a Parquet `index` of where each record lies.

    Every attempt at a task writes bundles under new names, and only those in the index, which Spark
    commits, belong to the archive. A lost or repeated task therefore cannot corrupt it. Tasks reach
    the folder through PyArrow, so it can be on a shared file system, HDFS, S3 or GCS.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._uri = Folder(spark, path).uri

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = MIN_REVISIT_BYTES,
        frame_bytes: int = FRAME_BYTES,
        bundle_bytes: int = BUNDLE_BYTES,
    ) -> None:
        """Write a record for each `page_id, url, html`. The archive must not exist yet.

        Identical payloads of at least `min_revisit_bytes` are deduplicated: the largest `page_id`
        gets the response record and the others get revisits. Frames roll over at `frame_bytes`
        uncompressed and bundles at `bundle_bytes` compressed; oversized records are never split.

        Null html is written as empty, a null or empty url becomes "about:blank", and invalid URI
        characters are percent-encoded. Rows with a null id are dropped, rows are deduplicated by
        id, and other columns are ignored. Empty input creates an archive with an empty index.
        """
        date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
        uri = self._uri

        def write_bundles(rows: Iterator[tuple]) -> Iterator[tuple]:
            return _write_bundles(
                _build_frames(rows, date, frame_bytes), uri, bundle_bytes
            )

        unique_pages = deduplicate_by_id(
            pages.select("page_id", "url", "html"), "page_id", "html"
        )
        payloads = unique_pages.selectExpr(
            "page_id", "url", "binary(coalesce(html, '')) AS payload"
        )
        with staging(self._spark) as stage:
            revisits = _find_revisits(payloads, min_revisit_bytes, stage)
            records = payloads.join(revisits, "page_id", "left")
            map_tuples(records, write_bundles, _INDEX_SCHEMA).write.parquet(
                f"{uri}/index"
            )

    def index(self) -> DataFrame:
        """Return each record's `record_id, page_id, bundle, frame` and in-frame `offset, length`."""
        return self._spark.read.schema(_INDEX_SCHEMA).parquet(f"{self._uri}/index")

    def read(self) -> DataFrame:
        """Read all records using each bundle's seek table. Revisits have a null payload."""
        uri = self._uri
        bundles = self._by_bundle(self.index().select("bundle").distinct())
        return map_tuples(
            bundles, lambda rows: _scan(rows, uri), warc_records.RECORD_SCHEMA
        )

    def fetch(self, requested_ids: DataFrame) -> DataFrame:
        """Look up records by `record_id` or `page_id`, reading only the frames that contain them."""
        uri = self._uri
        join_key = "record_id" if "record_id" in requested_ids.columns else "page_id"
        locations = (
            self.index()
            .join(requested_ids, join_key, "left_semi")
            .select("bundle", "frame", "offset")
        )
        sorted_locations = self._by_bundle(locations).sortWithinPartitions(
            locations.columns
        )
        return map_tuples(
            sorted_locations,
            lambda rows: _read_indexed_records(rows, uri),
            warc_records.RECORD_SCHEMA,
        )

    def _by_bundle(self, df: DataFrame) -> DataFrame:
        # Set the partition count explicitly, as these rows are tiny relative to the I/O they trigger.
        # Hash the column, or Spark would drop the shuffle as redundant and lose that count.
        return df.repartition(get_shuffle_partitions(self._spark), F.xxhash64("bundle"))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Copy `columns` from responses to their revisits. Like the payload, they must be null there."""
    keyed = records.selectExpr("*", "coalesce(refers_to, page_id) AS _response")
    aggregations = {f"_{name}": ("max", name) for name in columns}
    filled = with_group_aggregates(keyed, ["_response"], "page_id", **aggregations)
    return filled.selectExpr(
        *(f"_{c} AS {c}" if c in columns else c for c in records.columns)
    )


def _find_revisits(
    payloads: DataFrame, min_bytes: int, stage: StageFunction
) -> DataFrame:
    """Return `page_id, refers_to` for duplicates by SHA-256, as SHA-1 is not collision-resistant."""
    large_payloads = payloads.filter(f"length(payload) >= {min_bytes}")
    digests = stage(
        large_payloads.selectExpr("page_id", "unhex(sha2(payload, 256)) AS digest")
    )
    references = with_group_aggregates(
        digests, ["digest"], "page_id", refers_to=("max", "page_id")
    )
    return stage(
        references.filter("page_id < refers_to").select("page_id", "refers_to")
    )


def _build_frames(
    rows: Iterator[tuple], date: str, frame_bytes: int
) -> Iterator[tuple[bytes, list]]:
    """Yield compressed frames, each with the page id, offset and length of its records."""
    buffer, locations = bytearray(), []
    for page_id, url, payload, refers_to in rows:
        sha1 = hashlib.sha1(payload).digest()
        record = warc_records.serialize_record(
            page_id, url, payload, sha1, refers_to, date
        )
        locations.append((page_id, len(buffer), len(record)))
        buffer += record
        if len(buffer) >= frame_bytes:
            yield seekable_zstd.compress_frame(buffer), locations
            buffer, locations = bytearray(), []
    if locations:
        yield seekable_zstd.compress_frame(buffer), locations


def _write_bundles(
    frames: Iterator[tuple], uri: str, bundle_bytes: int
) -> Iterator[tuple]:
    """Write the frames to bundles, and yield the index rows of each bundle once it is closed."""
    file_system, folder = _resolve_bundle_folder(uri)
    for bundle in chunk_by_size(frames, lambda frame: len(frame[0]), bundle_bytes):
        name = f"{uuid.uuid4().hex}.warc.zst"
        compressed = [frame for frame, _ in bundle]
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{name}", compression=None
        ) as file:
            file.writelines([*compressed, seekable_zstd.build_seek_table(compressed)])
        for frame_index, (_, locations) in enumerate(bundle):
            for page_id, offset, length in locations:
                yield warc_records.record_id(
                    page_id
                ), page_id, name, frame_index, offset, length


def _scan(bundles: Iterator[tuple], uri: str) -> Iterator[tuple]:
    file_system, folder = _resolve_bundle_folder(uri)
    for (name,) in bundles:
        with file_system.open_input_file(f"{folder}/{name}") as file:
            reader = seekable_zstd.FrameReader(file)
            for frame_index in range(len(reader)):
                content, offset = reader.read(frame_index), 0
                while offset < len(content):
                    record, offset = warc_records.parse(content, offset)
                    yield record


def _read_indexed_records(locations: Iterator[tuple], uri: str) -> Iterator[tuple]:
    file_system, folder = _resolve_bundle_folder(uri)
    for name, bundle_locations in groupby(locations, itemgetter(0)):
        with file_system.open_input_file(f"{folder}/{name}") as file:
            reader = seekable_zstd.FrameReader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter(1)
            ):
                content = reader.read(frame_index)
                yield from (
                    warc_records.parse(content, offset)[0]
                    for *_, offset in frame_locations
                )


def _resolve_bundle_folder(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    # Unlike PyArrow, Hadoop uses the s3a scheme for S3 and does not percent-encode paths.
    scheme, _, path = f"{uri}/bundles".partition(":")
    scheme = "s3" if scheme == "s3a" else scheme
    return pyarrow.fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")
