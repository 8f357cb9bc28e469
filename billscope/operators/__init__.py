"""Reusable DataFrame operators: latest versions, zero-run flags, streaks,
dense monthly calendars and top-k per group."""
