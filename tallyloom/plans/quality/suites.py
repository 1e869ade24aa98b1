"""Loader for the project's validation suites, stored as JSON files in ``suite_files``."""

import json
from importlib.resources import files

from tallyloom.operators.checks import Suite, suites_from_config


def load_suites(name: str) -> list[Suite]:
    """Load the suites defined in ``suite_files/<name>.json``."""
    return suites_from_config(
        json.loads((files(__package__) / "suite_files" / f"{name}.json").read_text())
    )
