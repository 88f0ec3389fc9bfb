"""The command-line runner: job lookup and argument conversion."""

from __future__ import annotations

import pytest

from callstream.__main__ import _value
from callstream.plans import records
from callstream.streaming import jobs


def test_values_are_converted():
    assert _value("5") == 5 and _value("2.5") == 2.5 and _value("10 seconds") == "10 seconds"
