"""Data sources and sinks: landed inputs, stored tables, topics and exports."""
