"""Thresholds for turnaround detection and reconciliation."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class TurnaroundRules:
    """Turnaround detection and matching thresholds, in whole seconds.

    Attributes:
        min_duration_s: Minimum turnaround duration. Anything shorter is a touch-and-go or a sensor glitch.
        max_duration_s: Maximum turnaround duration. Anything longer is a parked aircraft.
        max_silence_s: Maximum gap between transponder pings. A longer gap ends the session.
        start_tolerance_s: ADS-B and radar turnarounds are match candidates if their starts differ by less than this.
        duration_tolerance_s: A match is accepted if the durations differ by at most this much.
    """

    min_duration_s: int = 900
    max_duration_s: int = 86_400
    max_silence_s: int = 3600
    start_tolerance_s: int = 3600
    duration_tolerance_s: int = 6000

    def __post_init__(self) -> None:
        if not 0 <= self.min_duration_s <= self.max_duration_s:
            raise ValueError(
                "The duration limits must satisfy 0 <= min_duration_s <= max_duration_s"
            )
        if (
            min(self.max_silence_s, self.start_tolerance_s) < 1
            or self.duration_tolerance_s < 0
        ):
            raise ValueError(
                "The silence and the start tolerance must be positive, the duration tolerance at least 0"
            )


DEFAULT_RULES = TurnaroundRules()
