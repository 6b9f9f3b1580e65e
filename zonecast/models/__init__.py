"""Per-zone demand models: numeric kernels that run inside Spark tasks, one zone per call."""
