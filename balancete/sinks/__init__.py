"""Output sinks: tables overwritten in full or by period, keyed tables that support upserts, and the run log."""
