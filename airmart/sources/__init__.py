"""Sources and sinks: API responses, the event topic, the raw log, stored tables and exports."""
