"""The command-line job catalog."""

from __future__ import annotations

import inspect

import pytest

from cabmeter.plans import search
from cabmeter.plans.catalog import jobs, parse_setting


def test_every_job_takes_spark_and_a_data_folder():
    known = jobs()
    assert len(known) >= 60
    for name, job in known.items():
        params = list(inspect.signature(job).parameters)
        assert params[0] == "spark" and params[1] in ("data_dir", "path"), name
        assert job.__doc__, name


def test_settings_take_the_type_of_their_default():
    job = search.fare_model_from_csv
    texts = ["epochs=30", "train_fraction=0.9", "chronological_split=true", "model_name=june"]
    assert dict(parse_setting(job, t) for t in texts) == {
        "epochs": 30, "train_fraction": 0.9, "chronological_split": True, "model_name": "june"
    }
    for wrong in ("epochs=many", "speed=3", "epochs", "chronological_split=perhaps"):
        with pytest.raises(ValueError):
            parse_setting(job, wrong)


def test_command_line_lists_jobs(capsys):
    from cabmeter.__main__ import main

    assert main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "fare_by_weekday_hour" in out and "fare_model_end_to_end" in out


def test_package_imports_without_a_session():
    import subprocess
    import sys
    from pathlib import Path

    root = Path(__file__).resolve().parent.parent
    out = subprocess.run([sys.executable, "-m", "cabmeter", "--list"], cwd=root, capture_output=True, text=True, timeout=120)
    assert out.returncode == 0, out.stderr
    assert len(out.stdout.splitlines()) >= 60
