"""Models trained on hit data: classification, forecasting, segmentation and recommendation."""
