"""Structured Streaming jobs that update warehouse tables. Results are independent of batch sizes and restarts."""
