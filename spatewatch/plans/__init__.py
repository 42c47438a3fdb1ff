"""Batch jobs and dashboard backends composed from sources, operators and sinks."""
