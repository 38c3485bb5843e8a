"""Models trained on orders: segmentation, forecasting, propensity and recommendations."""
