"""Sources and sinks: typed trip tables, raw CSV exports, saved tables."""
