"""The command-line entry point runs a job and rejects unknown ones."""

from __future__ import annotations

import pytest

from ordermart.__main__ import main
from tests.conftest import sf_dir


def test_run_prints_job_rows(spark, capsys):
    main(["run", "reporting.late_arrival_audit", sf_dir("sf0.001"), "--rows", "2"])
    out = capsys.readouterr().out
    assert "lag_days" in out and "day_id" in out


def test_unknown_job_is_rejected(spark):
    with pytest.raises(SystemExit):
        main(["run", "nosuch.job", sf_dir("sf0.001")])
    with pytest.raises(SystemExit):
        main(["run", "build.no_such_function", sf_dir("sf0.001")])
