"""Distributed DataFrame operators that tolerate heavy key skew."""
