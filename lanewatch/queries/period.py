"""Default reporting period and cutoff times for the queries."""

from datetime import UTC, datetime

PERIOD_START = datetime(2025, 3, 1, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2025, 3, 11, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2025, 3, 14, tzinfo=UTC)
AS_OF = datetime(2025, 3, 15, tzinfo=UTC)

PERIOD_START_SQL = f"TIMESTAMPTZ '{PERIOD_START.isoformat()}'"
AS_OF_SQL = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"
