"""growlake: PySpark analytics for indoor-farm telemetry.

Raw JSON posts land in bronze, are refined into typed silver tables with a
quarantine for rejected rows, and feed a star schema, equipment and crop
scoring, business KPIs and streaming alerts. Every operator is a
DataFrame-to-DataFrame function built from Spark's own expressions.
"""

__version__ = "0.1.0"
