"""The warehouse run log, which makes all writes of a run visible atomically.

A run consists of named steps. Each write is tagged with the step attempt that made it, and the log
records which attempts have completed::

    _runs/<n>/start.json               the run's parameters and initial table state
    _runs/<n>/<step>.<attempt>.json    the commits made by a step attempt
    _runs/<n>/<step>.<attempt>         empty marker: the attempt has finished
    _runs/<n>/end.json                 the final table state
    _runs/<n>/PUBLISHED                empty marker: the run has finished

A step sees the finished steps of its own run, while other readers see only published runs. An
interrupted step or an unpublished run therefore has no visible effect.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable
from typing import Any

from holdbook.sources.folders import Folder

RunRecord = dict[str, Any]

_RUNS = "_runs"
_START = "start.json"
_END = "end.json"
_PUBLISHED = "PUBLISHED"


def _list_run_numbers(root: Folder) -> list[int]:
    return sorted(
        (int(name) for name in root.entries(_RUNS) if name.isdigit()), reverse=True
    )


def _is_published(root: Folder, run_number: int) -> bool:
    return root.exists(_RUNS, str(run_number), _PUBLISHED)


def _get_latest_published_run(root: Folder) -> int:
    return next(
        (number for number in _list_run_numbers(root) if _is_published(root, number)), 0
    )


class ReadView:
    """Visibility rules for a reader: only writes from published runs are visible."""

    attempt: str | None = None

    def __init__(self, root: Folder, max_run_number: float = math.inf):
        self.root, self._newest_run = root, max_run_number

    def pinned(self) -> ReadView:
        """Return a snapshot of this view that excludes runs published later."""
        return ReadView(self.root, _get_latest_published_run(self.root))

    def sees(self, attempt: str) -> bool:
        run_number = int(attempt.split("/")[0])
        is_run_visible = run_number <= self._newest_run and _is_published(
            self.root, run_number
        )
        return is_run_visible and self.root.exists(_RUNS, attempt)

    def record(self, table_name: str, commit_number: int) -> None:
        """Record a commit. This is a no-op outside a run, where writes are visible immediately."""


class _StepReadView(ReadView):
    """A step attempt's view, which adds its own writes and those of its run's finished steps."""

    def __init__(self, root: Folder, run_number: int, step_name: str):
        super().__init__(root)
        self._run = run_number
        self.attempt = f"{run_number}/{step_name}.{uuid.uuid4().hex}"
        self.commits: dict[str, list[int]] = {}

    def pinned(self) -> ReadView:
        return self

    def sees(self, attempt: str) -> bool:
        if attempt.startswith(f"{self._run}/"):
            return attempt == self.attempt or self.root.exists(_RUNS, attempt)
        return super().sees(attempt)

    def record(self, table_name: str, commit_number: int) -> None:
        self.commits.setdefault(table_name, []).append(commit_number)


class Run:
    """A warehouse run. Resumes an interrupted run with the same ``start``, or begins a new one.

    An interrupted run with a different ``start`` is abandoned. ``previous`` is the end record of
    the latest published run. Concurrent runs on one warehouse are not supported.
    """

    def __init__(self, root: Folder, start: RunRecord):
        self._root = root
        self.previous = read_latest_run_record(root)
        self.number = max(_list_run_numbers(root), default=0)
        is_interrupted = not _is_published(root, self.number)
        if not (
            is_interrupted and root.read_json(_RUNS, str(self.number), _START) == start
        ):
            self.number += 1
            root.write_json(start, _RUNS, str(self.number), _START)

    def step(self, name: str, step_fn: Callable[[ReadView], object]) -> None:
        """Call ``step_fn`` with a new attempt's view, unless the step has already finished."""
        if name not in get_finished_steps(self._root, self.number):
            view = _StepReadView(self._root, self.number, name)
            step_fn(view)
            self._root.write_json(view.commits, _RUNS, f"{view.attempt}.json")
            self._root.touch(_RUNS, view.attempt)

    def view(self) -> ReadView:
        """Return a view that includes the steps finished so far."""
        return _StepReadView(self._root, self.number, "reader")

    def publish(self, end_record: RunRecord) -> None:
        if self.number != max(_list_run_numbers(self._root)):
            raise RuntimeError(f"another run has been started on {self._root.path}")
        self._root.write_json(end_record, _RUNS, str(self.number), _END)
        self._root.touch(_RUNS, str(self.number), _PUBLISHED)


def read_latest_run_record(root: Folder) -> RunRecord:
    """Return the end record of the latest published run, or an empty dict if there is none."""
    return root.read_json(_RUNS, str(_get_latest_published_run(root)), _END) or {}


def get_finished_steps(
    root: Folder, run_number: int
) -> dict[str, dict[str, list[int]]]:
    """Map each finished step of a run to its commit numbers, keyed by table name."""
    markers = (
        name
        for name in root.entries(_RUNS, str(run_number))
        if not name.endswith(".json")
    )
    return {
        name.split(".")[0]: root.read_json(_RUNS, str(run_number), f"{name}.json")
        for name in markers
        if name != _PUBLISHED
    }
