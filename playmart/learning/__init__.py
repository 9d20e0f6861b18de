"""Models trained on warehouse data: recommendation, forecasting, segmentation, year imputation."""
