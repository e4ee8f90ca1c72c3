"""Jobs that write: the daily load, the alert pass, backfills."""
