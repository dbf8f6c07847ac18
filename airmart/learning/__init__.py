"""Machine learning models trained on telemetry.

Training data is pre-aggregated into weighted cells on a fixed grid. Every row contributes, but training iterates
over the cells, whose count plateaus as the data grows.
"""
