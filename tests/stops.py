"""Fault injection for simulating a job crash at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from gridmargin.storage import files


@contextmanager
def stopped_before(path_part: str) -> Iterator[None]:
    """Inject a failure before publishing a path containing `path_part` and assert the job fails."""
    original_publish = files.publish

    def publish_or_raise(spark, staging_path, path):
        if path_part in path:
            raise InterruptedError("stopped on purpose")
        original_publish(spark, staging_path, path)

    with (
        mock.patch.object(files, "publish", publish_or_raise),
        pytest.raises(Exception, match="stopped on purpose"),
    ):
        yield
