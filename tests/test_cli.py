"""The command-line runner resolves jobs by module path."""

import pytest

from marketbars.__main__ import resolve
from marketbars.plans.report_jobs import top_movers


def test_resolve_names_a_job():
    assert resolve("plans.report_jobs.top_movers") is top_movers


def test_resolve_needs_a_module():
    with pytest.raises(SystemExit):
        resolve("top_movers")
