"""Round-trip tests for WARC archives, covering full scans and record lookups."""

import hashlib
import re
import shutil

import pyarrow as pa
import pytest
import zstandard

from market_series.llm import seekable_zstd, warc
from tests.llm import corpus

COLUMNS = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
# Synthetic injection cases: page 3's body mimics a WARC record, and page 4's URL an extra header.
PAGES = [
    (0, "http://example.org/empty", ""),
    (1, None, None),
    (2, "http://example.org/long", " ".join(corpus.random_words(0, 50_000))),
    (3, "http://example.org/", "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"),
    (4, "http://example.org/é?a=b: c\r\nPage-ID: 9", "😀"),
    *((n, f"http://example.org/{n}", "é" * 499 + "!") for n in range(5, 10)),
    *((n, f"http://example.org/{n}", "é" * 500) for n in range(10, 60)),
    *(
        (n, f"http://example.org/{n}", " ".join(corpus.random_words(n, 200)))
        for n in range(60, 150)
    ),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("web archive")
    pages_df = corpus.make_dataframe(
        spark, [*PAGES, PAGES[59], (None, "http://example.org/", "x")], COLUMNS
    )
    warc.WarcArchive(spark, str(path)).write(
        pages_df, frame_bytes=5000, bundle_bytes=20_000
    )
    return path


def test_pages_round_trip_and_large_duplicates_are_revisits(spark, folder):
    records_df = warc.WarcArchive(spark, str(folder)).read()
    resolved = sorted(
        warc.resolve_revisits(records_df, "payload").collect(), key=lambda r: r.page_id
    )
    for record, (page_id, _, html) in zip(resolved, PAGES, strict=True):
        assert record.payload == (html or "").encode()
        assert record.payload_digest == hashlib.sha1(record.payload).hexdigest()
        expected = ("revisit", 59) if 10 <= page_id < 59 else ("response", None)
        assert (record.record_type, record.refers_to) == expected
    assert resolved[1].url == "about:blank"
    assert resolved[4].url == "http://example.org/%C3%A9?a=b:%20c%0D%0APage-ID:%209"


def test_fetches_records_by_id(spark, folder):
    archive = warc.WarcArchive(spark, str(folder))
    expected_df = archive.read().filter("page_id % 7 = 3")
    for key in ("record_id", "page_id"):
        assert sorted(archive.fetch(expected_df.select(key)).collect()) == sorted(
            expected_df.collect()
        )
    assert archive.index().filter("frame > 0 AND offset > 0").count()


def test_bundles_are_valid_zstandard_files(folder):
    bundles = list(folder.glob("bundles/*.warc.zst"))
    reader = zstandard.ZstdDecompressor().stream_reader
    content = b"".join(
        reader(b.read_bytes(), read_across_frames=True).read() for b in bundles
    )
    assert len(bundles) > 3 and len(
        re.findall(rb"\r\nWARC-Record-ID: <", content)
    ) == len(PAGES)


def test_ignores_orphaned_bundles_from_failed_tasks(spark, folder, tmp_path):
    shutil.copytree(folder, tmp_path, dirs_exist_ok=True)
    shutil.copy(
        next(tmp_path.glob("bundles/*")), tmp_path / "bundles" / "lost.warc.zst"
    )
    assert warc.WarcArchive(spark, str(tmp_path)).read().count() == len(PAGES)


def test_frame_corruption_is_detected_and_isolated():
    frames = [
        seekable_zstd.compress_frame(content) for content in (b"first", b"second")
    ]
    data = bytearray(b"".join(frames) + seekable_zstd.build_seek_table(frames))
    data[len(frames[0]) - 5] ^= 1
    reader = seekable_zstd.FrameReader(pa.BufferReader(data))
    assert len(reader) == 2 and reader.read(1) == b"second"
    with pytest.raises(zstandard.ZstdError):
        reader.read(0)
    with pytest.raises(ValueError, match="seek table"):
        seekable_zstd.FrameReader(pa.BufferReader(data[:-1]))


def test_empty_input(spark, tmp_path):
    archive = warc.WarcArchive(spark, str(tmp_path))
    archive.write(corpus.make_dataframe(spark, [], COLUMNS))
    assert archive.read().collect() == []
