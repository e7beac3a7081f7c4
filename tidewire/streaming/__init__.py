"""Stateful stream operators and a runner with replay-safe, per-micro-batch sinks."""
