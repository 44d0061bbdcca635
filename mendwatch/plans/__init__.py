"""Lazy DataFrame plans for the reports. This package does not write any output."""
