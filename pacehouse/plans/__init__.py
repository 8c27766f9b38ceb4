"""Batch jobs that move activities from the source to the marts and perform table maintenance."""
