"""Batch jobs that read and update the tables of a store."""
