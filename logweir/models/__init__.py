"""Models trained on topics and logs: call failures, record volume and log line templates."""
