"""Batch jobs that write to a warehouse. Each publishes its tables atomically, so a failed job can be rerun."""
