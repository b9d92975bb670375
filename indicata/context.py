"""Run context: the clock and names every layer stamps onto its rows."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone


@dataclass(frozen=True)
class RunContext:
    """One run of a layer. The clock is injected so reruns and tests are repeatable."""

    job_name: str = "indicata"
    clock: datetime = field(default_factory=lambda: datetime.now(timezone.utc))

    @property
    def stamp(self) -> str:
        """Processing time as text, ``YYYYmmdd_HHMMSS`` in UTC."""
        return self.clock.astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")

    @property
    def date(self) -> str:
        """Processing date as text, ``YYYY-mm-dd``."""
        return self.clock.astimezone(timezone.utc).strftime("%Y-%m-%d")

    @property
    def day(self) -> str:
        """Processing day as a partition value, ``YYYYmmdd``."""
        return self.clock.astimezone(timezone.utc).strftime("%Y%m%d")

    def later(self) -> "RunContext":
        """A context for a rerun of the same job with a fresh clock value."""
        return RunContext(self.job_name, datetime.now(timezone.utc))
