"""Batch jobs that chain sources, operators and sinks, from single tasks to a full refresh."""
