"""Predict app downloads from ad clicks on Spark: features, training, release gate and stream scoring."""
