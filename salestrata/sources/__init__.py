"""Data sources and sinks: landing files, extracts and warehouse tables."""
