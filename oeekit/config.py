"""Plant parameters shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class OeeConfig:
    """Planning constants and alert thresholds.

    planned_minutes: planned production minutes per grain row and day (T).
    ideal_rate: nominal units per minute (R).
    min_oee_pct / min_availability_pct: floors, in percent.
    max_daily_downtime: ceiling on a day's summed downtime, in minutes.
    max_scrap_pct: ceiling on the scrap rate, in percent.
    target_oee_pct: the world-class OEE target used by the target gap.
    """

    planned_minutes: float = 480.0
    ideal_rate: float = 50.0
    min_oee_pct: float = 60.0
    min_availability_pct: float = 70.0
    max_daily_downtime: float = 120.0
    max_scrap_pct: float = 3.0
    target_oee_pct: float = 80.0

    def __post_init__(self) -> None:
        if not 0 < self.planned_minutes <= 1440:
            raise ValueError("planned_minutes must lie in (0, 1440]")
        if self.ideal_rate <= 0:
            raise ValueError("ideal_rate must be positive")

    @property
    def cycle_time(self) -> float:
        """Minutes per unit at the ideal rate, guarded against a zero rate."""
        return 1.0 / max(0.001, self.ideal_rate)

    @property
    def daily_capacity(self) -> float:
        """Units a grain row could make in its planned time at the ideal rate."""
        return self.planned_minutes * self.ideal_rate


DEFAULT_CONFIG = OeeConfig()
