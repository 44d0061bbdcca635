"""Recheck reporting for condition monitoring of plant equipment, built on PySpark.

An initial check finds a fault, the fault is repaired, and a recheck marks it OK or not OK. This package turns those
work orders into a daily lake and warehouse report, on-demand exports, live tables and reliability analyses.
"""

__version__ = "0.1.0"
