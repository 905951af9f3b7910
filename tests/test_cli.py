"""Tests for the command-line interface."""

import json

from larder.catalog import catalog
from larder.cli import main
from tests.support import response, rows


def test_list_command_prints_all_catalog_queries(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(catalog())
