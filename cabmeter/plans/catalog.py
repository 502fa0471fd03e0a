"""The package's jobs by name, for the command line.

A job is a public function of a plans module whose first parameters are
``spark`` and ``data_dir`` (a folder of tables) or ``path`` (CSV files); any
further parameters are its settings.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from cabmeter.plans import cleaning, ingest, modeling, preparation, published, reports, search, streams

INPUTS = (("spark", "data_dir"), ("spark", "path"))


def jobs() -> dict[str, Callable]:
    """Every job by its function's name, without the suffix ``_job``."""
    found = {}
    for module in (cleaning, reports, preparation, published, modeling, search, ingest, streams):
        for name, function in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(function) or function.__module__ != module.__name__:
                continue
            if tuple(inspect.signature(function).parameters)[:2] in INPUTS and function.__doc__:
                found[name.removesuffix("_job")] = function
    return found


def settings(job: Callable) -> dict[str, inspect.Parameter]:
    """The settings of a job that text can give: those whose default is a number, a text, a flag or None."""
    rest = list(inspect.signature(job).parameters.items())[2:]
    return {name: p for name, p in rest if p.default is None or isinstance(p.default, (bool, int, float, str))}


def parse_setting(job: Callable, text: str) -> tuple[str, object]:
    """Turn ``name=value`` into a setting of ``job``, typed like its default."""
    name, equals, value = text.partition("=")
    known = settings(job)
    if not equals or name not in known:
        raise ValueError(f"unknown setting {text!r}; this job takes {', '.join(known) or 'none'}")
    default = known[name].default
    if isinstance(default, bool):
        if value.lower() not in ("true", "false"):
            raise ValueError(f"{name} is true or false, not {value!r}")
        return name, value.lower() == "true"
    return name, value if default is None else type(default)(value)
