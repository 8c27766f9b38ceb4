"""An ELT pipeline and analytics warehouse for sports activities, built on Apache Spark."""

__version__ = "0.1.0"
