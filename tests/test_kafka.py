"""The services with Kafka: which options reach the connector, and which lines are sent.  No broker is needed."""

import os
import re

import pytest

from floodscope import __main__ as cli


class _Query:
    def awaitTermination(self):
        pass


def test_commands_without_input_are_refused():
    for args in (["ship", "--brokers", "a:1"], ["detect"], ["batches.batch_volume", "--root", "/in", "--brokers", "a:1"]):
        with pytest.raises(SystemExit):
            cli.main([*args, "--out", "/out"])
