"""DataFrame -> DataFrame operators of the decision analysis."""
