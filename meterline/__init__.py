"""Smart-meter telemetry on Spark: ingestion, alerting, warehousing and reporting."""

from meterline.rules import Rules
from meterline.session import build_session

__all__ = ["Rules", "build_session"]
