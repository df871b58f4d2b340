"""Tests for text exports and archives. All lines and zip files are synthetic, and many are deliberately corrupted."""

from __future__ import annotations

import io
import zipfile
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from halfstar.plans import loading
from halfstar.schemas import INPUT_TABLES
from halfstar.sources.archives import read_archive_files, extract_archives
from halfstar.sources.inputs import read_input, read_valid
from halfstar.sources.outputs import OutputFolder
from halfstar.sources.text import (
    export_lines,
    parse_rating_lines,
    read_lines,
    get_rejected_movie_lines,
)
from halfstar.workflows import ingest
from tests import brute_force
from tests.compare import row_multiset, physical_plan
from tests.datasets import read_rows, build_zip

ARCHIVES = INPUT_TABLES["rating_archives"]


def test_rejected_lines_report_first_matching_reason(frame):
    reasons = {
        " \t": "blank",
        "1,2,3,4": "field_count",
        "1::2::3::4::": "field_count",
        "1::2::NA::0": "bad_number",
        "+1::2::3::4": "bad_number",
        "1::2::3.3::0": "bad_rating",
        "1::2::3::0": "bad_ts",
    }
    accepted, rejected = parse_rating_lines(
        frame(zip([*reasons, " 007 ::2::\t4.50::9"]), "line_text STRING")
    )
    assert accepted.collect() == [(7, 2, 4.5, 9)]
    assert dict(rejected.collect()) == reasons


def test_movie_lines_without_valid_id_are_rejected(frame):
    lines = frame(zip(["", "movie::title::genres", " 5 ::Fine"]), "line_text STRING")
    assert dict(get_rejected_movie_lines(lines).collect()) == {
        "": "blank",
        "movie::title::genres": "bad_id",
    }


def test_exported_lines_round_trip(spark, frame, output):
    bom_line = "\N{ZERO WIDTH NO-BREAK SPACE}1::x"
    texts = [
        bom_line,
        bom_line,
        "",
        ' "quoted", \\ ',
        "🎞" * 5000,
        "a\N{LINE SEPARATOR}b",
        "",
        *[bom_line] * 7,
    ]
    lines = frame(zip(texts), "line_text STRING")
    assert row_multiset(
        read_lines(spark, export_lines(lines, output.path("files"))).select("line_text")
    ) == row_multiset(lines)


@pytest.mark.parametrize("block_chars", [1, 100, 10**6])
def test_archive_lines_do_not_depend_on_block_size(spark, odd_dir, block_chars):
    lines, unreadable = extract_archives(
        read_input(spark, odd_dir, "rating_archives"), block_chars=block_chars
    )
    assert row_multiset(lines) == Counter(
        brute_force.read_archive_lines(read_rows(odd_dir, "rating_archives"))
    )
    assert sorted(row.archive_id for row in unreadable.collect() if row.reason) == [
        4,
        5,
        6,
        7,
        8,
        10,
    ]


def test_large_archive_is_distributed_across_partitions(frame):
    archive = frame(
        [(1, "large.zip", build_zip({"ratings.dat": "1::2::3::4\n" * 30_000}))],
        ARCHIVES,
    )
    lines, _ = extract_archives(archive, block_chars=2000)
    assert (
        max(n for _, n in lines.groupBy(F.spark_partition_id()).count().collect())
        < 15_000
    )
    assert (
        lines.agg(F.count("*"), F.count_distinct("line_no"), F.max("line_no")).first()
        == (30_000,) * 3
    )


@pytest.mark.filterwarnings("ignore:Duplicate name")
def test_members_with_duplicate_paths_are_read_with_consecutive_line_numbers(frame):
    buffer = io.BytesIO(build_zip({"ratings.dat": "first\nsecond"}))
    with zipfile.ZipFile(buffer, "a") as archive:
        archive.writestr("ratings.dat", "third\n")
    lines, _ = extract_archives(frame([(1, "twice.zip", buffer.getvalue())], ARCHIVES))
    assert sorted(lines.collect()) == [
        (1, "ratings.dat", *line) for line in enumerate(["first", "second", "third"], 1)
    ]


def test_zip_files_are_loaded_from_folder(spark, tmp_path, output):
    uploads = tmp_path / "up loads"
    uploads.mkdir()
    (uploads / "a 1%.zip").write_bytes(
        build_zip({"x/ratings.dat": "1::2::3::4\n", "x/movies.dat": "2::Old::A"})
    )
    (uploads / "b.zip").write_bytes(
        build_zip({"movies.dat": '2::"Two", The (2002)::A|B\n'})
    )
    (uploads / "c.zip").write_bytes(b"cut off")
    (uploads / "d.zip").touch()
    archives = read_archive_files(spark, uploads)
    assert archives.where("length > 0").count() == 3
    assert ingest.load_archives(archives, output).collect() == [
        (1, 1, 2, 3.0, 4, '"Two", The (2002)', "A|B")
    ]
    assert row_multiset(
        output.table(ingest.UNREADABLE_ARCHIVES).read().select("file_name")
    ) == {("c.zip",): 1, ("d.zip",): 1}


def test_archive_ids_follow_decoded_file_name_order(spark, tmp_path):
    names = [
        "a+b.zip",
        "a b.zip",
        "a!b.zip",
        "a%20b.zip",
        "Z.zip",
        *(f"{number}.zip" for number in range(40)),
    ]
    for length, name in enumerate(names):
        (tmp_path / name).write_bytes(bytes(length))
    actual = (
        read_archive_files(spark, tmp_path)
        .select("archive_id", "file_name", "length")
        .collect()
    )
    assert sorted(actual) == [
        (number, name, names.index(name) or None)
        for number, name in enumerate(sorted(names), 1)
    ]


def test_loads_archive_larger_than_four_gigabytes(tmp_path, output):
    with (tmp_path / "huge.zip").open("wb") as file:
        # Create a sparse file so the skipped bytes use no disk space.
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("ratings.dat", "\n1::2::3::4\n")
    assert ingest.load_archive(file.name, output).collect() == [
        (2, 1, 2, 3.0, 4, None, None)
    ]


def test_single_archive_with_corrupt_last_member_publishes_nothing(tmp_path, output):
    content = build_zip(
        {"ratings.dat": "1::2::3::4\n" * 99_999, "movies.dat": "2::Lost::A"},
        zipfile.ZIP_STORED,
    )
    (tmp_path / "export.zip").write_bytes(content.replace(b"Lost", b"List"))
    with pytest.raises(ingest.UnreadableArchiveError, match="CRC"):
        ingest.load_archive(str(tmp_path / "export.zip"), output)
    assert not Path(output.root).exists()


def test_movie_deduplication_keeps_last_line_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2500")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    (tmp_path / "ratings.dat").write_text("1::2::3::4\n")
    (tmp_path / "movies.dat").write_text(
        "".join(f"2::Take {number}::A\n" for number in range(700))
    )
    assert (
        ingest.load_text_files(str(tmp_path), OutputFolder(session)).first().title
        == "Take 699"
    )


def test_text_ingestion_is_idempotent(spark, odd_dir, output):
    first_load = row_multiset(loading.ingest_text_exports(spark, odd_dir, output.root))
    loading.ingest_text_exports(spark, odd_dir, output.root)
    assert row_multiset(output.table(ingest.ENRICHED_RATINGS).read()) == first_load
    n_rejected = output.table(ingest.REJECTED_RATING_LINES).read().count()
    assert first_load.total() + n_rejected == len(read_rows(odd_dir, "rating_lines"))


def test_validation_filters_are_pushed_down_to_parquet_scan(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    pushed_filters = physical_plan(read_valid(session, odd_dir)).partition(
        "PushedFilters"
    )[2]
    assert (
        "GreaterThan(ts,0)" in pushed_filters
        and "LessThanOrEqual(rating,5.0)" in pushed_filters
    )
