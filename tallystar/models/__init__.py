"""Models trained on sales history: forecasting, anomaly detection, repeat purchases and customer segmentation."""
