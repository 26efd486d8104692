"""Helpers for running CLI commands as an operator would."""

import re

from shelflife import cli


def run(*args) -> int:
    """Run a CLI command and return its exit code."""
    return cli.main(list(map(str, args)))


def get_confirmation_options(capsys, *args) -> list[str]:
    """Dry-run a command and return the options required to confirm it."""
    assert run(*args) == 0
    return re.findall(r"Add (.+) to go ahead", capsys.readouterr().out)[-1].split()
