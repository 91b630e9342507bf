"""Sources and sinks: discovery, snapshot loading, lookups, warehouse, export."""
