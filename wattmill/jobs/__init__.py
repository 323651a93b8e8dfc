"""Batch jobs that modify a warehouse. Each write is atomic, even if the job is interrupted."""
