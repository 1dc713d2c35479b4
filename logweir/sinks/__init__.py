"""Output sinks: idempotent tables, fan-out sinks and REST endpoints."""
