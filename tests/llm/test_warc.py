"""Tests for WARC I/O and replica audits. All pages and file corruption are synthetic."""

import gzip
import io
import random
import shutil
import tracemalloc
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.tables import collect_sorted_tuples
from touchline.llm.fixity import MerkleTrees, audit_replica
from touchline.llm.warc import read_warc, write_warc
from touchline.llm.warc_format import Span, build_resource_record, scan_spans
from touchline.sources.tables import create_small_dataframe

DATE = "2026-01-01T00:00:00Z"
PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_warc_record(record_id: int, size: int = 2000) -> bytes:
    content = random.Random(record_id).randbytes(size)
    return build_resource_record(
        str(record_id), f"http://example.com/{record_id}", content, DATE
    )


def test_record_is_valid_gzip_member_with_mandatory_headers():
    member = build_resource_record("1", "a b\r\nX: y", b"<p>", DATE)
    header, content = gzip.decompress(member).split(b"\r\n\r\n", 1)
    version, *fields = header.decode().split("\r\n")
    assert (version, content) == ("WARC/1.1", b"<p>\r\n\r\n")
    assert {"WARC-Type: resource", f"WARC-Date: {DATE}", "Content-Length: 3"} <= set(
        fields
    )
    assert "WARC-Target-URI: a%20b%0D%0AX:%20y" in fields


@pytest.mark.parametrize("store", [bytes, gzip.decompress], ids=["gzip", "plain"])
def test_scan_covers_all_bytes_and_recovers_from_bit_flips(store):
    first, middle, last = (store(make_warc_record(record_id)) for record_id in range(3))
    for offset in range(len(middle)):
        corrupted = bytearray(middle)
        corrupted[offset] ^= 0x40
        spans = list(
            scan_spans(io.BytesIO(first + corrupted + last), compressed=store is bytes)
        )
        assert [span.length for span in spans] == [len(first), len(middle), len(last)]
        assert spans[2].headers["warc-target-uri"] == "http://example.com/2"


def test_records_embedded_in_content_are_not_parsed():
    inner = gzip.decompress(make_warc_record(1)) * 20
    outer = gzip.decompress(build_resource_record("outer", None, inner, DATE))
    (span,) = scan_spans(io.BytesIO(outer), compressed=False)
    assert span.content == inner


def scan_with_peak_memory(warc_bytes: bytes, *options: bool) -> tuple[list[Span], int]:
    file = io.BytesIO(warc_bytes)
    tracemalloc.start()
    try:
        return list(scan_spans(file, *options)), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_whole_file_gzip_is_scanned_as_one_span_with_bounded_memory():
    gzipped_file = gzip.compress(
        gzip.decompress(make_warc_record(1, size=100_000)) * 200, 1
    )
    spans, peak_bytes = scan_with_peak_memory(gzipped_file + make_warc_record(2), True)
    assert spans[0] == Span(0, len(gzipped_file))
    assert spans[1].headers["warc-target-uri"] == "http://example.com/2"
    assert peak_bytes < 1_000_000


@pytest.mark.parametrize("store", [bytes, gzip.decompress], ids=["gzip", "plain"])
def test_large_record_is_not_buffered_when_content_is_skipped(store):
    warc_bytes = store(make_warc_record(1, size=20_000_000))
    (span,), peak_bytes = scan_with_peak_memory(warc_bytes, store is bytes, False)
    assert (span.length, span.content) == (len(warc_bytes), None)
    assert span.headers["content-length"] == "20000000"
    assert peak_bytes < 1_000_000


@pytest.mark.parametrize("store", [bytes, gzip.decompress], ids=["gzip", "plain"])
def test_scan_handles_records_across_read_buffer_boundaries(store):
    sizes = [0, 1, *range(7700, 8200)]
    warc_bytes = b"".join(store(make_warc_record(size, size)) for size in sizes)
    spans = scan_spans(io.BytesIO(warc_bytes), compressed=store is bytes)
    assert [span.content for span in spans] == [
        random.Random(n).randbytes(n) for n in sizes
    ]


@pytest.mark.parametrize("store", [bytes, gzip.decompress], ids=["gzip", "plain"])
def test_truncated_record_yields_unparsed_span(store):
    warc_bytes = store(make_warc_record(1, size=50))
    for length in range(1, len(warc_bytes)):
        assert list(scan_spans(io.BytesIO(warc_bytes[:length]), store is bytes)) == [
            Span(0, length)
        ]


def test_pages_round_trip_through_warc(spark, tmp_path):
    pages = [
        (page_id, f"http://example.com/é{page_id}", text)
        for page_id, text in enumerate([*EDGE_CASE_TEXTS, "y" * 3_000_000])
    ]
    pages += [pages[3], (None, None, "no id")]
    output_dir = str(tmp_path / "a 100% archive")
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, pages, PAGE_SCHEMA)
    ).coalesce(2)
    index_df = write_warc(pages_df, output_dir, DATE, file_bytes=600)

    records = (
        read_warc(spark, output_dir)
        .join(index_df, ["file", "offset", "length"], "full")
        .collect()
    )
    actual = [
        (r.page_id, r.headers["warc-target-uri"], r.content.decode()) for r in records
    ]
    expected = [
        (page_id, url or "about:blank", html or "") for page_id, url, html in pages
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert len({r.headers["warc-record-id"] for r in records}) == len(pages)
    assert len({r.file for r in records}) > 2
    with pytest.raises(FileExistsError):
        write_warc(pages_df, output_dir, DATE)


def test_reads_all_large_records(spark, tmp_path):
    sizes = [9_000_000, 9_000_001, 5, 20_000_000, 0]
    records = (
        build_resource_record(str(size), None, bytes(size), DATE) for size in sizes
    )
    (tmp_path / "bulky.warc.gz").write_bytes(b"".join(records))
    sizes_df = read_warc(spark, str(tmp_path)).selectExpr(
        "offset", "length(content) AS size"
    )
    assert [size for _, size in sorted(sizes_df.collect())] == sizes


class TestAudit:
    RECORDS = [make_warc_record(record_id) for record_id in range(60)]
    NAMES = ("same", "flipped", "cut", "grown", "shifted", "lost")

    def offset(self, record_index: int) -> int:
        return sum(map(len, self.RECORDS[:record_index]))

    @pytest.fixture(scope="class")
    def folder(self, spark, tmp_path_factory) -> Path:
        base_dir = tmp_path_factory.mktemp("replicas")
        original = b"".join(self.RECORDS)
        (base_dir / "primary/crawl").mkdir(parents=True)
        for name in self.NAMES:
            (base_dir / f"primary/crawl/{name}.warc.gz").write_bytes(original)
        shutil.copytree(
            base_dir / "primary",
            base_dir / "mirror",
            ignore=shutil.ignore_patterns("lost*"),
        )
        flipped = bytearray(original)
        flipped[self.offset(40) + 500] ^= 1
        modified_files = {
            "flipped": flipped,
            "cut": original[: self.offset(58) + 100],
            "grown": original + make_warc_record(60),
            "shifted": original[: self.offset(58)]
            + b"junk"
            + original[self.offset(58) :],
            "new": make_warc_record(61),
        }
        for name, content in modified_files.items():
            (base_dir / f"mirror/crawl/{name}.warc.gz").write_bytes(content)
        for replica in ("primary", "mirror"):
            MerkleTrees.build(
                spark, str(base_dir / replica), str(base_dir / f"{replica}-trees")
            )
        return base_dir

    @pytest.fixture(scope="class")
    def trees(self, spark, folder) -> list[MerkleTrees]:
        return [
            MerkleTrees.load(spark, str(folder / f"{name}-trees"))
            for name in ("primary", "mirror")
        ]

    def test_merkle_roots_match_only_for_unmodified_file(self, trees):
        primary, mirror = (
            set(collect_sorted_tuples(replica.roots())) for replica in trees
        )
        assert [name for name, _ in primary & mirror] == ["crawl/same.warc.gz"]

    def test_locates_every_corruption_type(self, trees):
        expected = [
            ("cut", 58, "damaged"),
            ("cut", 59, "missing"),
            ("flipped", 40, "damaged"),
            ("grown", 60, "unexpected"),
            *(("lost", record_index, "missing") for record_index in range(60)),
            ("new", 0, "unexpected"),
            ("shifted", 58, "moved"),
            ("shifted", 59, "moved"),
        ]
        assert collect_sorted_tuples(
            audit_replica(*trees), "file", "offset", "finding"
        ) == [
            (f"crawl/{name}.warc.gz", self.offset(record_index), finding)
            for name, record_index, finding in expected
        ]

    def test_skips_records_in_matching_subtrees(self, trees):
        primary, mirror = (
            [nodes.filter("file LIKE '%flipped%'") for nodes in replica.levels]
            for replica in trees
        )
        pruned_leaves = primary[0].filter(f"offset > {self.offset(20)}")
        findings_df = audit_replica(
            MerkleTrees((pruned_leaves, *primary[1:])), MerkleTrees(tuple(mirror))
        )
        assert collect_sorted_tuples(findings_df, "uri", "finding") == [
            ("http://example.com/40", "damaged")
        ]
