"""Fault injection that simulates a process crash at a chosen commit."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from wattfold.sources.files import Folder


@contextmanager
def stopped_at_commit(number: int, *, after: bool):
    """Inject a failure just before or after the ``number``-th table commit and assert that the block raises it."""
    original_commit = Folder.create_text
    commit_count = 0

    def commit_with_failure(folder, name, text):
        nonlocal commit_count
        commit_count += 1
        if commit_count != number or after:
            original_commit(folder, name, text)
        if commit_count == number:
            raise RuntimeError("stopped on purpose")

    with patch.object(Folder, "create_text", commit_with_failure), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
