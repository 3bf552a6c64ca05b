"""Machine-health analytics on Spark.

Checks and normalizes sensor, alert and inspection feeds that arrive in
different schemas and units, combines them with work orders into per-machine
features, scores each machine's health, confidence and readiness, and trains
and evaluates failure classifiers on look-back features before labelled
outcomes.
"""

__version__ = "0.1.0"
