"""Fault injection for simulating a job that fails mid-run."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from snaptally.sources.folders import Folder


@contextmanager
def stopped_before_commit_to(table: str):
    """Inject and expect a failure after the table's files are written but before the commit."""
    original_publish = Folder.publish_text

    def publish_or_fail(folder: Folder, name: str, text: str) -> None:
        if f"/{table}/" in folder.location:
            raise RuntimeError("stopped by the test")
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
