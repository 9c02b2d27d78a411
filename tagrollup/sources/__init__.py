"""Sources and sinks: the Parquet tables, the text feeds, tuple-text exports and keyed tables."""
