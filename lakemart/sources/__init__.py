"""Sources and sinks: exports, CSV, the holiday web service and the lake."""
