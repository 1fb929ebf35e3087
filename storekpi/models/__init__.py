"""Models fitted on Spark for prediction, forecasting, effect estimation and segmentation."""
