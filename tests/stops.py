"""Fault injection helpers that simulate a job crash just before or after a release is published."""

from contextlib import contextmanager
from unittest.mock import patch

from tallystar import Store


class Stopped(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stop_at_release(release: int, after_publishing: bool = False):
    original_publish = Store.publish

    def publish_with_fault(store: Store) -> None:
        should_crash = store.release + 1 == release
        if after_publishing or not should_crash:
            original_publish(store)
        if should_crash:
            raise Stopped

    with patch.object(Store, "publish", publish_with_fault):
        yield
