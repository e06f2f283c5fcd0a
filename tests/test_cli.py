"""The command-line entry point runs a job and writes its rows."""

import os
import tempfile

from revlens.__main__ import main
from revlens import jobs


def test_job_command_shows_rows(spark, sf001, capsys):
    main(["job", "highest_rated_per_state", sf001, "--show", "2"])
    assert "state" in capsys.readouterr().out
