"""Models trained on contracts: classification, price regression, segmentation, community and anomaly detection."""
