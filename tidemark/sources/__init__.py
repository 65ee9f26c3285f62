"""Input readers and idempotent output storage for safe reruns and restarts."""
