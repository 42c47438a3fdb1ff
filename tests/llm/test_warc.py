"""Tests for writing and reading WARC archives, using synthetic pages and simulated corruption."""

import gzip
import hashlib
import zlib
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from spatewatch.filesystem import FileSystem
from spatewatch.llm import queries, statements
from spatewatch.llm.warc import (
    ArchiveLayout,
    read_archive,
    restore_pages,
    write_archive,
)
from tests.llm import made_up
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_tables_equal, collect_rows

SMALL_ARCHIVE_LAYOUT = ArchiveLayout(
    datetime(2025, 10, 1, 12, tzinfo=UTC), shard_bytes=60_000, file_bytes=15_000
)
PAGES = [
    (
        i,
        f"https://{'hot' if i % 2 else i}.test/{i % 50}",
        made_up.prose(i if i % 3 else 0),
    )
    for i in range(200)
]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame(made_up.table(PAGES, made_up.PAGE_SCHEMA))


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "crawl [1] 100%"
    return archive_dir, collect_rows(
        write_archive(pages, str(archive_dir), SMALL_ARCHIVE_LAYOUT)
    )


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


def test_records_are_well_formed_gzip_members_sorted_by_url(archive):
    records = []
    for data in read_warc_files(archive[0]).values():
        for index, member in enumerate(iter_gzip_members(data)):
            header, _, body = member.partition(b"\r\n\r\n")
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert (version, fields["WARC-Date"], body[-4:]) == (
                "WARC/1.1",
                "2025-10-01T12:00:00Z",
                b"\r\n\r\n",
            )
            assert int(fields["Content-Length"]) == len(body) - 4
            assert (
                fields["WARC-Block-Digest"]
                == f"sha256:{hashlib.sha256(body[:-4]).hexdigest()}"
            )
            assert (fields["WARC-Type"] == "warcinfo") == (index == 0)
            records.append(fields)
    sort_keys = [
        (fields["WARC-Target-URI"], int(fields["WARC-Page-ID"]))
        for fields in records
        if "WARC-Page-ID" in fields
    ]
    assert sort_keys == sorted((url, page_id) for page_id, url, _ in PAGES)
    assert len({fields["WARC-Record-ID"] for fields in records}) == len(records)


def test_files_roll_over_by_compressed_size_and_match_manifest(archive):
    archive_dir, manifest = archive
    files = read_warc_files(archive_dir)
    assert [(row["file"], row["bytes"], row["sha256"]) for row in manifest] == [
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    ]
    records_per_shard = Counter(
        row["file"][:5] for row in manifest for _ in range(row["records"])
    )
    assert len(files) > len(records_per_shard) > 2 and max(
        records_per_shard.values()
    ) < 2 * min(records_per_shard.values())
    assert 13_000 < max(map(len, files.values())) <= 15_000
    assert not list(archive_dir.glob(".*.open"))


def test_output_bytes_are_independent_of_row_order_partitioning_and_plan(
    pages, archive, tmp_path, as_if_large
):
    write_archive(
        with_conflicting_columns(pages).repartition(7, "html"),
        str(tmp_path),
        SMALL_ARCHIVE_LAYOUT,
    )
    assert read_warc_files(tmp_path) == read_warc_files(archive[0])


def test_round_trip_restores_pages_and_resolves_revisit_records(spark, tmp_path):
    rows = [
        *PAGES[:9],
        PAGES[0],
        PAGES[3],
        (None, None, PAGES[0][2]),
        (-1, "", ""),
        (300, "u", "é\r\n\r\n" * 200_000),
    ]
    write_archive(
        spark.createDataFrame(made_up.table(rows, made_up.PAGE_SCHEMA)),
        str(tmp_path),
        replace(SMALL_ARCHIVE_LAYOUT, file_bytes=1),
    )
    assert Counter(
        map(tuple, restore_pages(read_archive(spark, str(tmp_path))).collect())
    ) == Counter(rows)


def test_interrupted_write_is_not_committed_and_can_be_retried(
    spark, pages, archive, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "rename", raise_interrupted)
        write_archive(pages, str(tmp_path), SMALL_ARCHIVE_LAYOUT)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_archive(spark, str(tmp_path))
    (tmp_path / ".00000-00000.warc.gz.lost.open").write_bytes(b"half a file")
    assert (
        collect_rows(write_archive(pages, str(tmp_path), SMALL_ARCHIVE_LAYOUT))
        == archive[1]
    )
    assert read_archive(spark, str(tmp_path)).count() == len(PAGES)
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path), SMALL_ARCHIVE_LAYOUT)


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda members: members[:-1], "manifest lists"),
        (
            lambda members: [member.replace(b" the ", b" THE ") for member in members],
            "damaged",
        ),
    ],
)
def test_read_archive_detects_corruption(spark, pages, tmp_path, damage, complaint):
    write_archive(pages.limit(5), str(tmp_path), SMALL_ARCHIVE_LAYOUT)
    ((name, data),) = read_warc_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        b"".join(map(gzip.compress, damage(list(iter_gzip_members(data)))))
    )
    with pytest.raises(Exception, match=complaint):
        read_archive(spark, str(tmp_path)).collect()


def test_archived_pages_query_matches_reference_sql(spark, corpus):
    assert_tables_equal(
        queries.archived_pages(spark, corpus).toArrow(),
        run_reference_sql(statements.ARCHIVED_PAGES, corpus),
    )


@pytest.mark.parametrize("ending", ["", "&page={}"])
def test_pages_sharing_long_url_prefix_are_sharded_evenly(spark, tmp_path, ending):
    rows = [
        (
            page_id,
            f"https://hot.test/?q={'x' * 300}{ending.format(page_id)}",
            f"{page_id:0400}",
        )
        for page_id in range(600)
    ]
    manifest = collect_rows(
        write_archive(
            spark.createDataFrame(made_up.table(rows, made_up.PAGE_SCHEMA)),
            str(tmp_path),
            SMALL_ARCHIVE_LAYOUT,
        )
    )
    records_per_shard = Counter(
        row["file"][:5] for row in manifest for _ in range(row["records"])
    )
    assert list(records_per_shard.values()) == [60] * 10
    records = sorted(
        read_archive(spark, str(tmp_path)).collect(), key=lambda record: record.file
    )
    assert [(record.url, record.page_id) for record in records] == sorted(
        (url, page_id) for page_id, url, _ in rows
    )
