"""End-to-end CLI tests, from raw files to trained models, on the smallest realistic dataset."""

from itertools import groupby
from pathlib import Path

import pytest

from starsift.cli import COMMANDS, main
from starsift.jobs import outputs, run_all
from starsift.jobs.outputs import OutputRoot
from starsift.plans.files_sql import CLEANED_FILES, OUTPUT_ROW_COUNTS
from starsift.plans.rating_sql import STAR_LABELS
from tests.support import assert_same_rows, run_sql, to_tuples

STAGE_OUTPUTS = (outputs.CLEANED, outputs.EXPLORATION, *run_all.RESULT_TABLES)


@pytest.fixture(scope="module")
def raw_dir(small_dir, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("raw")
    lines = to_tuples(
        run_sql(small_dir, "SELECT file_name, line FROM review_lines ORDER BY 1")
    )
    for name, rows in groupby(lines, key=lambda row: row[0]):
        (input_dir / name).write_text(
            "".join(f"{line}\n" for _, line in rows), encoding="utf-8"
        )
    return str(input_dir)


@pytest.fixture(scope="module")
def finished(spark, raw_dir, tmp_path_factory):
    root = OutputRoot(spark, str(tmp_path_factory.mktemp("root")))
    main(["run", root.path, "--input", raw_dir])
    return root


def run_and_list_rewritten_outputs(root, *args):
    """Run a command and return the names of the stage outputs that it rewrote."""

    def list_part_files():
        return {
            name: set(Path(root.path, name).rglob("*.parquet"))
            for name in STAGE_OUTPUTS
        }

    files_before = list_part_files()
    main(args)
    return [
        name for name, files in list_part_files().items() if files != files_before[name]
    ]


def test_run_writes_all_tables_models_and_reports(finished, small_dir):
    assert_same_rows(
        run_all.count_outputs(finished), run_sql(small_dir, OUTPUT_ROW_COUNTS)
    )
    metrics = ["accuracy", "k", "rmse", "rmse"]
    for name, metric in zip(run_all.RESULT_TABLES, metrics):
        assert finished.model(name).stages
        assert finished.report(name)[metric] > 0
    report = finished.report(outputs.EXPLORATION)
    assert report["schema"]["stars"] == "double"
    assert len(report["preview"]) == len(report["length_preview"]) == 5


def test_rerun_skips_completed_stages(finished, raw_dir):
    assert (
        run_and_list_rewritten_outputs(
            finished, "run", finished.path, "--input", raw_dir
        )
        == []
    )


def test_restart_reruns_only_failed_stage(finished, raw_dir, small_dir, monkeypatch):
    def raise_os_error(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(OutputRoot, "record", raise_os_error)
        main(["run", finished.path, "--stages", "forecast", "--force"])
    with pytest.raises(FileNotFoundError, match="No finished model"):
        finished.model(outputs.FORECASTS)

    assert run_and_list_rewritten_outputs(
        finished, "run", finished.path, "--input", raw_dir
    ) == [outputs.FORECASTS]
    assert_same_rows(
        run_all.count_outputs(finished), run_sql(small_dir, OUTPUT_ROW_COUNTS)
    )


def test_config_change_or_missing_file_reruns_only_affected_stages(finished):
    run_args = ["run", finished.path, "--stages", *run_all.STAGES[1:]]
    assert run_and_list_rewritten_outputs(
        finished, *run_args, "--trees", "3", "--parallelism", "1"
    ) == [outputs.FORECASTS]
    next(Path(finished.model_path(outputs.USER_SEGMENTS)).rglob("*.parquet")).unlink()
    next(Path(finished.table_path(outputs.EXPLORATION)).rglob("*.parquet")).unlink()
    expected = [outputs.EXPLORATION, outputs.USER_SEGMENTS, outputs.FORECASTS]
    assert run_and_list_rewritten_outputs(finished, *run_args) == expected


def test_new_file_is_ingested_and_cleaned_with_existing_data(
    spark, root, raw_dir, small_dir, tmp_path
):
    stage_args = ["--stages", "land", "clean"]
    main(["run", root.path, "--input", raw_dir, *stage_args])
    main(["merge", root.path, f"{small_dir}/review_arrivals.parquet"])
    existing_rows = to_tuples(
        root.table(outputs.CLEANED).select("review_id", "stars", "text")
    )
    new_file = tmp_path / "extra.json"
    new_file.write_text('{"stars":3,"text":"One more"}\n')
    main(["run", root.path, "--input", raw_dir, str(new_file), *stage_args])
    main(["export", root.table_path(outputs.CLEANED), str(tmp_path / "plain")])
    exported_df = spark.read.parquet(str(tmp_path / "plain")).select(
        "review_id", "stars", "text"
    )
    assert_same_rows(exported_df, [*existing_rows, (None, 3, "One more")])


def test_file_listings_are_not_truncated(spark, tmp_path, capsys):
    file_names = [f"part-{i:03d}.json" for i in range(105)]
    landing_path = str(tmp_path / "landing")
    (tmp_path / "raw").mkdir()
    for name in file_names:
        (tmp_path / "raw" / name).write_text("{}\n")
    main(["land", str(tmp_path / "raw"), landing_path])
    assert [
        line.split()[0] for line in capsys.readouterr().out.strip().splitlines()[1:]
    ] == file_names
    main(
        [
            "audit",
            landing_path,
            str(tmp_path / "quarantine"),
            "--report",
            str(tmp_path / "audit"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "audit")).count() == 105


def test_missing_stage_input_raises_clear_error(root):
    with pytest.raises(FileNotFoundError, match="No complete table"):
        main(["run", root.path, "--stages", "segments"])
    with pytest.raises(ValueError, match="needs input files"):
        main(["run", root.path])


def test_jobs_run_as_individual_commands(
    spark, root, raw_dir, small_dir, tmp_path, capsys
):
    landing_path = root.table_path(outputs.LANDING)
    arrivals_path = f"{small_dir}/review_arrivals.parquet"
    main(["land", raw_dir, landing_path])
    main(["check", landing_path])
    main(["audit", landing_path, root.table_path(outputs.QUARANTINE)])
    main(["explore", landing_path, root.path])
    main(["profile", landing_path, root.path])
    main(["clean", landing_path, root.table_path(outputs.CLEANED)])
    assert_same_rows(root.cleaned().read(), run_sql(small_dir, CLEANED_FILES))

    main(["drift", root.path, arrivals_path])
    main(["merge", root.path, arrivals_path])
    stop_words_path = f"{small_dir}/stop_words.parquet"
    main(["ratings", root.path, "--tree-counts", "3", "--stop-words", stop_words_path])
    main(["segments", root.path, "--segment-counts", "2"])
    main(["forecast", root.path, "--trees", "3", "--by-time"])
    main(["forecast-tuned", root.path, "--tree-counts", "3", "--depths", "1", "2"])
    main(["forecast-next", root.path, str(tmp_path / "next"), "--trees", "3"])

    merged_users_df = root.cleaned().read().select("user_id").distinct()
    assert_same_rows(
        root.table(outputs.USER_SEGMENTS).select("user_id"), merged_users_df
    )
    assert root.report(outputs.TUNED_FORECASTS)["num_trees"] == 3
    assert root.report(outputs.TIME_BACKTEST)["cutoff_month"] > "2022"
    assert root.report(outputs.PROFILE)["row_count"] > 0
    assert not spark.read.parquet(str(tmp_path / "next")).isEmpty()
    stdout = capsys.readouterr().out
    for header in "byte_count rule_name kept_lines stddev p75 drift row_status".split():
        assert header in stdout


@pytest.mark.parametrize(
    ("name", "answer"), [("score", "predicted_stars"), ("assign", "segment")]
)
def test_saved_models_score_new_reviews(
    spark, finished, small_dir, tmp_path, name, answer
):
    main(
        [
            name,
            finished.path,
            f"{small_dir}/review_arrivals.parquet",
            str(tmp_path / "out"),
        ]
    )
    predictions = to_tuples(spark.read.parquet(str(tmp_path / "out")).select(answer))
    assert predictions
    assert (None,) not in predictions


def test_view_does_not_truncate_values(finished, capsys):
    main(
        ["view", "segments", finished.table_path(outputs.USER_SEGMENTS), "--rows", "3"]
    )
    stdout = capsys.readouterr().out
    user_ids = sorted(
        row.user_id for row in finished.table(outputs.USER_SEGMENTS).dropna().collect()
    )
    assert [user_id in stdout for user_id in user_ids[:4]] == [True, True, True, False]


def test_named_query_writes_result_to_output_path(spark, small_dir, tmp_path):
    main(["query", "star_label_index", small_dir, "--output", str(tmp_path / "labels")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "labels")), run_sql(small_dir, STAR_LABELS)
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit):
        main([name, "--help"])
    assert f"usage: starsift {name}" in capsys.readouterr().out
