"""Data sources and sinks: statement folders, document decoders and warehouse tables."""
