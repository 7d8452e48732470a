"""Tests for the command-line interface."""

import pytest

from waybill import cli
from waybill.jobs import all_jobs


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in all_jobs())
