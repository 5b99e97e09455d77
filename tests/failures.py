"""Inject a failure at a chosen point in a job to simulate a process crash."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from bidtrail.sources.files import Folder
from bidtrail.sources.warehouse import Table


@contextmanager
def stopping_at(table: Table, *, published: bool) -> Iterator[None]:
    """Inject and expect a failure once the table's files are written: just after the commit if ``published``, else just before."""
    original_create_text = Folder.create_text

    def failing_create_text(folder: Folder, name: str, text: str) -> None:
        is_target = name.startswith(f"{table.name}/")
        if published or not is_target:
            original_create_text(folder, name, text)
        if is_target:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield
