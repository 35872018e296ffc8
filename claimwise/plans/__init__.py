"""Plans of the library: DataFrame-to-DataFrame jobs of the risk model and claims analytics."""
