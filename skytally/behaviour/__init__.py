"""The k-means model of flight behaviour: training, scoring and anomaly reports."""
