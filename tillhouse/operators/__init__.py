"""Generic relational operators with no retail-specific logic.

Each gives exact results and keeps its tasks balanced even under heavy key skew.
"""
