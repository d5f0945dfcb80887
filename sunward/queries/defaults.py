"""Default query parameters, chosen for the June 2025 feeds."""

from datetime import datetime

# Cutoff that splits the feeds for queries that load or compare two batches.
SECOND_BATCH_START = datetime(2025, 6, 16)

# Models are trained on data available before this time and evaluated on the rest.
TRAINING_CUTOFF = datetime(2025, 6, 23)

# Snapshot time of the scheduler's run log.
RUN_LOG_AS_OF = datetime(2025, 6, 30)

# Earliest departure time from the home airport.
FIRST_DEPARTURE = datetime(2025, 6, 2)

# Start of the range covered by the second history backfill.
BACKFILL_START = datetime(2025, 6, 12)

RECIPIENT = "owner@mail.example"
