"""Aircraft telemetry on Spark: ingest position events, build a quality-gated warehouse and analyse the traffic."""

__version__ = "0.1.0"
