"""The command-line runner lists jobs and writes a job's result."""

import os

import pytest

from custlens import cli


def test_list(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(cli.JOBS)
    assert all(line.split()[0] in cli.JOBS for line in out)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere", "/nowhere"])


def test_runs_a_job(spark, sf0001, tmp_path):
    out = str(tmp_path / "counts")
    assert cli.main(["rfm_segment_counts", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
