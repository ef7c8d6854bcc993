"""Sources and sinks: CSV files, the text-line stream, compaction."""
