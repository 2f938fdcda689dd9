"""Driver and passenger tables built from change logs: full tables, increments, snapshots and history."""
