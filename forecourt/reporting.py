"""Helpers for logging job metrics."""

import json
import logging

logger = logging.getLogger("forecourt")


def log_metrics(event: str, **figures) -> None:
    """Log metrics as single-line JSON, attaching ``event`` and ``figures`` to the log record."""
    payload = json.dumps(figures, default=str, ensure_ascii=False)
    logger.info("%s %s", event, payload, extra={"event": event, "figures": figures})


def safe_ratio(numerator: float | None, denominator: float | None) -> float | None:
    """Return the ratio, or None if the denominator is zero or None. A None numerator counts as 0."""
    return (numerator or 0) / denominator if denominator else None
