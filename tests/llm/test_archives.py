"""Tests for WARC reads, writes and replica audits. All pages and corruption are synthetic."""

import gzip
import random
import re
import shutil
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from saleslake.llm.fixity import (
    ROOT_LEVEL,
    audit_replicas,
    locate_corruption,
    build_merkle_trees,
)
from saleslake.llm.warc import read_warc, write_warc
from saleslake.session import materialize_as_parquet
from tests.builders import at
from tests.compare import to_sorted_tuples, values
from tests.llm.corpus import (
    generate_text,
    make_partitioned_df,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
FINDING_COLUMNS = ["replica", "finding", "offset", "repair_from"]


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> Path:
    """Write two archives and return their directory. The first spans several offset ranges."""
    pages = [
        (page_id, f"https://example.org/{page_id}", generate_text(400, page_id))
        for page_id in range(200)
    ]
    folder = tmp_path_factory.mktemp("archives") / "original"
    write_warc(
        make_partitioned_df(spark, PAGES_SCHEMA, pages).coalesce(1),
        str(folder),
        at("10:00"),
        archive_bytes=200_000,
    )
    return folder


@pytest.fixture
def replicas(original, tmp_path) -> dict[str, str]:
    return {name: str(shutil.copytree(original, tmp_path / name)) for name in "abc"}


@pytest.fixture(scope="module")
def offsets(spark, original) -> list[int]:
    return values(
        read_warc(spark, str(original)).filter("archive LIKE '%-000.warc.gz'"), "offset"
    )


def get_first_archive(folder: str) -> Path:
    return min(Path(folder).glob("*.warc.gz"))


def overwrite(folder: str, offset: int, data: bytes) -> None:
    with get_first_archive(folder).open("r+b") as archive:
        archive.seek(offset)
        archive.write(data)


def test_edge_case_pages_round_trip_through_valid_archives_after_task_retry(
    spark, tmp_path
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    large_html = random.Random(1).randbytes(3_000_000).hex()
    nested_warc = "é\r\n\r\nWARC/1.1\r\n\r\n"
    pages = [
        (None, None, None),
        (1, "http://a/é b\r\nX: y", ""),
        *[(2, "http://b", nested_warc)] * 2,
        (3, "http://c", large_html),
    ]
    pages_df = make_partitioned_df(spark, PAGES_SCHEMA, pages).mapInArrow(
        fail_on_first_attempt, PAGES_SCHEMA
    )
    folder = tmp_path / "odd [é] 100%"
    written = write_warc(
        with_conflicting_columns(pages_df, "archive", "offset"),
        str(folder),
        at("10:00"),
    )
    records = read_warc(spark, str(folder))
    assert to_sorted_tuples(records, "url", "content") == [
        ("about:blank", b""),
        ("http://a/%C3%A9%20b%0D%0AX:%20y", b""),
        *[("http://b", nested_warc.encode())] * 2,
        ("http://c", large_html.encode()),
    ]
    assert to_sorted_tuples(
        records.groupBy("archive").agg(F.count("*"), F.sum("length"))
    ) == to_sorted_tuples(written)
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in folder.glob("*.warc.gz")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(folder), at("10:00"))


def test_identical_replicas_are_intact_and_empty_replicas_return_no_rows(
    spark, replicas, tmp_path
):
    assert values(audit_replicas(spark, replicas), "finding") == ["intact"] * 2
    empty_dir = str(tmp_path / "empty")
    assert write_warc(
        make_partitioned_df(spark, PAGES_SCHEMA, []), empty_dir, at("10:00")
    ).isEmpty()
    assert audit_replicas(spark, {"a": empty_dir, "b": empty_dir}).isEmpty()


def test_audit_locates_record_and_replica_for_each_corruption_type(
    spark, replicas, offsets
):
    size = get_first_archive(replicas["a"]).stat().st_size
    overwrite(replicas["a"], offsets[3] + 200, b"rot")
    # No checksum covers a gzip member's timestamp, so this record still decompresses.
    overwrite(replicas["a"], offsets[50] + 4, b"\x01")
    overwrite(replicas["b"], offsets[71] - 20, bytes(40))
    overwrite(replicas["b"], size, gzip.compress(b"WARC/1.1\r\n\r\n"))
    with get_first_archive(replicas["c"]).open("r+b") as archive:
        archive.truncate(offsets[-2] + 10)

    audit = audit_replicas(spark, replicas)
    assert to_sorted_tuples(audit, *FINDING_COLUMNS) == [
        ("a", "altered", offsets[50], "b"),
        ("a", "unreadable", offsets[3], "b"),
        ("b", "missing", offsets[71], "a"),
        ("b", "unexpected", size, None),
        ("b", "unreadable", offsets[70], "a"),
        ("c", "missing", offsets[-1], "a"),
        ("c", "unreadable", offsets[-2], "a"),
        (None, "intact", None, None),
    ]
    assert all(
        url.startswith("https://example.org/")
        for url in values(audit.filter("repair_from IS NOT NULL"), "url")
    )


def test_two_replica_audit_prefers_readable_replica_then_first(
    spark, replicas, offsets
):
    overwrite(replicas["a"], offsets[3] + 200, b"rot")
    overwrite(replicas["a"], offsets[50] + 4, b"\x01")
    audit = audit_replicas(spark, {name: replicas[name] for name in "ab"}).filter(
        "finding != 'intact'"
    )
    assert to_sorted_tuples(audit, *FINDING_COLUMNS) == [
        ("a", "unreadable", offsets[3], "b"),
        ("b", "altered", offsets[50], "a"),
    ]


def test_reads_and_audits_uncompressed_archives(spark, original, tmp_path):
    uncompressed = gzip.decompress(get_first_archive(str(original)).read_bytes())
    record_offsets = [match.start() for match in re.finditer(b"WARC/1.1", uncompressed)]
    corrupted = bytearray(uncompressed[:-9])
    corrupted[record_offsets[5] - 10], corrupted[record_offsets[20]] = ord("#"), ord(
        "#"
    )
    for name, content in (("a", uncompressed), ("b", corrupted)):
        (tmp_path / name / "nested").mkdir(parents=True)
        (tmp_path / name / "nested" / "crawl.warc").write_bytes(content)

    gzip_records = read_warc(spark, str(original)).filter(
        "archive LIKE '%-000.warc.gz'"
    )
    assert to_sorted_tuples(
        read_warc(spark, str(tmp_path / "a")), "url", "content"
    ) == to_sorted_tuples(gzip_records, "url", "content")
    audit = audit_replicas(spark, {name: str(tmp_path / name) for name in "ab"})
    expected = [
        ("altered", record_offsets[4]),
        ("unreadable", record_offsets[20]),
        ("unreadable", record_offsets[-1]),
    ]
    assert to_sorted_tuples(audit, "archive", "finding", "offset") == [
        ("nested/crawl.warc", *finding) for finding in expected
    ]


def test_all_records_of_deleted_archive_are_reported_missing(spark, replicas, offsets):
    get_first_archive(replicas["a"]).unlink()
    audit = audit_replicas(spark, replicas).filter("finding != 'intact'")
    assert to_sorted_tuples(audit, *FINDING_COLUMNS) == [
        ("a", "missing", offset, "b") for offset in offsets
    ]


def test_traverses_only_mismatched_merkle_branches(spark):
    records = spark.range(0, 1 << 30, 50_000, 3).selectExpr(
        "explode(array('a', 'b')) AS replica",
        "'big' AS archive",
        "id AS offset",
        "9L AS length",
        "true AS readable",
    )
    digest = F.when(
        F.expr("replica = 'b' AND offset = 700000000"), F.lit(b"other")
    ).otherwise(F.lit(b"same"))
    trees = materialize_as_parquet(
        build_merkle_trees(
            records.withColumns({"digest": digest, "url": F.lit("about:blank")})
        )
    )
    assert (
        trees.filter(F.col("level") == ROOT_LEVEL).select("digest").distinct().count()
        == 2
    )

    # Make the leaves far from the corruption mismatch, so visiting any of them would produce an extra finding.
    is_far_leaf = F.expr("level = 0 AND abs(offset - 700000000) > 65536")
    tampered_trees = trees.withColumn(
        "digest",
        F.when(is_far_leaf, F.col("replica").cast("binary")).otherwise(F.col("digest")),
    )
    assert to_sorted_tuples(
        locate_corruption(tampered_trees, ["a", "b"]), *FINDING_COLUMNS
    ) == [("b", "altered", 700_000_000, "a")]
