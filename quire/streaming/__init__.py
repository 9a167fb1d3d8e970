"""Structured Streaming jobs: restartable loads of snapshot files, page extraction on arrival,
running counts, geocoding on arrival and hourly counts closed by a watermark."""
