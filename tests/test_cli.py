"""Tests for the command-line interface and job storage locations."""

import os
import subprocess
import sys
from pathlib import Path
from unittest import mock

import pytest

from ampyard.cli import build_parser, get_all_jobs, main
from ampyard.session import materialize, get_shared_dir, temporary_settings
from tests.support import assert_tables_equal, run_reference_query

REPO_ROOT = Path(__file__).parents[1]


def test_all_jobs_are_documented_in_help_and_readme():
    help_text = build_parser().format_help()
    readme = (REPO_ROOT / "README.md").read_text()
    assert [
        name
        for name in get_all_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_result_is_printed_and_saved(spark, odd, tmp_path, capsys):
    assert (
        main(["energy_price_trend", "--source", odd, "--save", f"{tmp_path}/trend"])
        == 0
    )
    assert "peak_date" in capsys.readouterr().out
    assert_tables_equal(
        spark.read.parquet(f"{tmp_path}/trend"),
        run_reference_query("energy_price_trend", odd),
    )


def run_in_new_process(cwd, *args):
    command = [sys.executable, "-m", "ampyard", *args, "--master", "local[4]"]
    env = {**os.environ, "PYTHONPATH": os.pathsep.join([str(REPO_ROOT), *sys.path])}
    result = subprocess.run(command, cwd=cwd, env=env, capture_output=True, text=True)
    assert result.returncode == 0, result.stderr
    return result.stdout


def test_local_mode_does_not_require_shared_or_output_dir(odd, tmp_path):
    assert "dunmor" in run_in_new_process(tmp_path, "dim_city", "--source", odd)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    data_file, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in data_file


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = mock.Mock(conf={}, **{"sparkContext.master": master})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


def test_temporary_settings_restores_original_config(spark):
    original_conf = spark.conf.getAll
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
