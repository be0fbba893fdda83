"""The command-line runner lists, shows and writes job results."""

import os

import pytest

from tidemark.__main__ import jobs, main
from tidemark.plans import awards


def test_lists_jobs(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "awards.age_by_race" in out and "fraud.key_audit" in out and "housing.describe" in out
    assert "awards.with_birth_year" not in jobs()


def test_runs_a_job_to_parquet(spark, small, scratch):
    target = os.path.join(scratch, "ages")
    assert main(["run", "awards.age_by_race", "--folder", small, "--output", target]) == 0
    written = spark.read.parquet(target)
    expected = awards.age_by_race(spark, small)
    assert written.exceptAll(expected).count() == 0 and expected.exceptAll(written).count() == 0
    with pytest.raises(Exception):
        main(["run", "awards.age_by_race", "--folder", small, "--output", target])
    assert main(["run", "awards.age_by_race", "--folder", small, "--output", target,
                 "--format", "csv", "--overwrite"]) == 0


def test_unknown_job(capsys):
    assert main(["show", "awards.nothing", "--folder", "x"]) == 2
