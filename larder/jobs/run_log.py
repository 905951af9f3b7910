"""Record the status and counts of each stage run in the ``run_log`` table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from larder.schemas import TABLES
from larder.sources.literals import literal_table
from larder.sources.warehouse import Append, Change, Warehouse

logger = logging.getLogger(__name__)


@dataclass
class StageRun:
    """An in-progress stage run. Callers set ``counts`` and call ``finish`` on success."""

    warehouse: Warehouse
    stage: str
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    counts: dict[str, int] = field(default_factory=dict)

    def finish(self, *changes: Change) -> None:
        """Atomically publish the stage's final changes and a success log entry."""
        self.warehouse.publish(*changes, self.entry("success"))
        logger.info("%s succeeded: %s", self.stage, self.counts)

    def entry(self, status: str, error: str | None = None) -> Append:
        """Build the change that logs the run's current state."""
        row = (
            self.stage,
            self.started_at,
            datetime.now(UTC),
            status,
            self.counts,
            error,
        )
        return Append(
            "run_log", literal_table(self.warehouse.spark, [row], TABLES["run_log"].ddl)
        )


@contextmanager
def logged_stage(warehouse: Warehouse, stage: str) -> Iterator[StageRun]:
    """Track a stage run. On error, log the failure without publishing pending writes, then re-raise.

    Only the exception type is stored, because the message could contain data or a connection string.
    """
    run = StageRun(warehouse, stage)
    try:
        yield run
    except Exception as error:
        with never_masking(error):
            warehouse.reopen().publish(run.entry("failed", type(error).__name__))
        raise


@contextmanager
def never_masking(error: Exception) -> Iterator[None]:
    """Attach any cleanup exception to ``error`` as a note, so it does not mask the original failure."""
    try:
        yield
    except Exception as cleanup_error:
        error.add_note(f"Recording this failure failed too: {cleanup_error!r}")
