"""The reports: statement workload, locks and sessions, waits and undo, capacity."""
