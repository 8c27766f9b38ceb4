"""Data sources and sinks: warehouse tables and decoders for each input format."""
