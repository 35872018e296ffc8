"""claimwise: health-plan risk adjustment and claims analytics on Apache Spark."""

__version__ = "0.1.0"
