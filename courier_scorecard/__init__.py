"""Daily courier ratings on Spark: summaries, scores, smoothing, publishing, replays,
calibration, data-quality checks and streaming upkeep."""

__version__ = "0.1.0"
