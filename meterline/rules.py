"""Configuration and sentinel values shared by all jobs."""

from dataclasses import dataclass

# Default value for a missing device id, device type or status.
UNKNOWN = "unknown"

WATER_METER = "water_meter"
ELECTRICITY_METER = "electricity_meter"


@dataclass(frozen=True)
class Rules:
    """Per-deployment settings for enriching readings, flagging anomalies and raising alerts.

    Attributes:
        site: Overrides the sender's location in every published record.
        low_limit: Readings below this value are flagged as anomalies.
        high_limit: Readings above this value are flagged as anomalies.
        alert_threshold: Typed readings above this value raise an alert, regardless of anomaly flag.
    """

    site: str = "Dublin"
    low_limit: float = 0
    high_limit: float = 1000
    alert_threshold: float = 1000

    def __post_init__(self) -> None:
        if self.low_limit > self.high_limit:
            raise ValueError(
                f"low_limit {self.low_limit} is above high_limit {self.high_limit}"
            )


DEFAULT_RULES = Rules()
