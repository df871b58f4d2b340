"""Tests for the multi-stage workflows and the CLI."""

from __future__ import annotations

from pathlib import Path

import pytest

from halfstar import cli
from halfstar.models.effects import EffectsModel
from halfstar.plans import exploring, modelling, updating
from halfstar.plans.registry import all_jobs
from halfstar.workflows import promotion, study
from tests import brute_force
from tests.datasets import (
    DAY,
    FEED_START,
    utc_datetime,
    read_rows,
    write_rows,
    write_tables,
    build_zip,
)


def find_success_markers(output):
    return set(Path(output.root).rglob("_SUCCESS"))


def test_study_resumes_on_same_input_and_skips_completed_stages(
    spark, odd_dir, empty_dir, output, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "best_penalties", interrupt)
        modelling.archives_to_final_score(spark, odd_dir, output.root)
    for completed_stage in ("load_archives", "split_for_modelling", "error_curves"):
        monkeypatch.setattr(study, completed_stage, interrupt)

    resumed = modelling.archives_to_final_score(spark, odd_dir, output.root).first()
    assert tuple(resumed) == pytest.approx(
        brute_force.expected_study_result(read_rows(odd_dir, "rating_archives")),
        abs=1e-12,
    )
    markers_before = find_success_markers(output)
    assert (
        modelling.archives_to_final_score(spark, odd_dir, output.root).first()
        == resumed
    )
    with pytest.raises(ValueError, match="other input files"):
        modelling.archives_to_final_score(spark, empty_dir, output.root)
    assert find_success_markers(output) == markers_before


def test_study_rejects_overwritten_input_table(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(study, "_study", lambda *_: "studied")
    data_dir = write_tables(
        tmp_path / "tables", {"ratings": [(1, 1, 4.0, 1_500_000_000)]}
    )
    assert [
        modelling.ratings_to_final_score(spark, data_dir, output.root) for _ in range(2)
    ] == ["studied"] * 2
    write_rows(
        Path(data_dir, "ratings.parquet"), "ratings", [(1, 1, 5.0, 1_500_000_000)]
    )
    with pytest.raises(ValueError, match="other input files"):
        modelling.ratings_to_final_score(spark, data_dir, output.root)


def test_study_accepts_extracted_files_and_rejects_modified_file(
    spark, odd_dir, tmp_path, output
):
    tables = {"ratings.dat": "rating_lines", "movies.dat": "movie_lines"}
    files = {
        name: "".join(f"{row[-1]}\n" for row in read_rows(odd_dir, table)[1:])
        for name, table in tables.items()
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    arguments = cli.parse_arguments(["study", str(tmp_path), "--output", output.root])
    n_rejected, *result = cli.execute(spark, arguments).first()
    assert result == pytest.approx(
        brute_force.expected_study_result([(1, "all.zip", build_zip(files))]), abs=1e-12
    )
    assert n_rejected + sum(result[:3]) == files["ratings.dat"].count("\n")
    (tmp_path / "movies.dat").write_text("1::Another (2000)::A")
    with pytest.raises(ValueError, match="other input files"):
        cli.execute(spark, arguments)


def test_model_promotion_is_atomic_and_requires_better_score(
    spark, tmp_path, output, monkeypatch
):
    def get_current_training_size():
        return EffectsModel.load(output.table(promotion.CURRENT_MODEL)).n_ratings

    data_dir = write_tables(tmp_path / "tables", {"ratings": [(1, 1, 1.0, FEED_START)]})
    unscored = sorted(
        updating.retrain_and_promote(spark, data_dir, output.root).collect()
    )
    assert unscored == [
        ("deployed", 1, 1.0, 0, 0, None, True),
        ("retrained", 1, 1.0, 0, 0, None, False),
    ]
    markers_before = find_success_markers(output)
    assert (
        sorted(updating.retrain_and_promote(spark, data_dir, output.root).collect())
        == unscored
    )
    assert find_success_markers(output) == markers_before

    feed = [
        (day, 1, 1, 5.0, FEED_START, utc_datetime(FEED_START + day * DAY))
        for day in (0, 0, 1, 40)
    ]
    write_rows(Path(data_dir, "rating_feed.parquet"), "rating_feed", feed)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(promotion, "_score", lambda *_: 1 / 0)
        updating.retrain_and_promote(spark, data_dir, output.root)
    assert get_current_training_size() == 1
    assert (
        updating.retrain_and_promote(spark, data_dir, output.root)
        .where("is_current")
        .first()
        .model
        == "retrained"
    )
    assert get_current_training_size() == 3


def test_report_rerun_overwrites_previous_output(spark, odd_dir, tmp_path, output):
    exploring.exploration_report(spark, odd_dir, output.root)
    assert (
        output.table("weekly_trends").read().where("lo < fit AND fit < hi").count()
        == 160
    )
    single_rating_dir = write_tables(
        tmp_path / "tables", {"ratings": [(1, 1, 4.0, 1_500_000_000)]}
    )
    exploring.exploration_report(spark, single_rating_dir, output.root)
    assert output.table("rating_histogram").read().collect() == [(0, 4.0, 4.0, 1)]


def test_cli_lists_all_jobs(capsys):
    cli.main(["list"])
    listed_jobs = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert listed_jobs == list(all_jobs())


@pytest.mark.parametrize(
    ("job", "table"),
    [("matrix_shape", "matrix_shape"), ("rating_quality_audit", "rating_audit")],
)
def test_cli_saves_job_result(spark, odd_dir, output, job, table):
    result = cli.execute(
        spark, cli.parse_arguments(["run", job, odd_dir, "--output", output.root])
    )
    assert output.table(table).read().collect() == result.collect() != []
