"""Sources and sinks: uploaded CSV files stored as bytes, and CSV exports."""
