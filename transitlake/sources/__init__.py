"""Sources and sinks: input tables, landed feed answers and period CSV files."""
