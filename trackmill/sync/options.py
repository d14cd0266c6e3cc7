"""Configuration options for sync jobs."""

from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from enum import Enum, StrEnum


class Mode(Enum):
    """Which polls a sync processes and where each team's read starts."""

    INCREMENTAL = "incremental"
    """Process pending polls from the team's watermark."""

    BACKFILL = "backfill"
    """Reprocess all landed polls from the team's start date."""

    STREAM = "stream"
    """Process pending polls from the team's start date. The stream tracks new data, so nothing is dropped as late."""


class Trigger(StrEnum):
    """How a sync was started, as recorded in its audit rows. A backfill's ISSUES rows record BACKFILL instead."""

    SCHEDULED = "SCHEDULED"
    MANUAL = "MANUAL"


@dataclass(frozen=True)
class SyncOptions:
    """Configuration for a sync run.

    as_of:
        Teams whose tracking starts after this date are excluded.
    team_keys:
        If given, only eligible teams with these keys are synced.
    default_start:
        Fallback start date for teams without one.
    polls_per_pass:
        Maximum number of polls merged and published in one pass. Results are the same for any value; lower
        values lose less work in a crash, while higher values read the stored tables less often.
    """

    mode: Mode = Mode.INCREMENTAL
    as_of: date = field(default_factory=lambda: datetime.now(UTC).date())
    team_keys: tuple[str, ...] | None = None
    default_start: date | None = None
    polls_per_pass: int = 16
    trigger: Trigger = Trigger.SCHEDULED
