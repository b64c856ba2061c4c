"""Classification, forecasting, segmentation and outlier detection using Spark ML or aggregates."""
