"""Derive and predict aircraft turnaround times with PySpark.

``functions`` and ``operators`` provide the building blocks, ``sources`` reads and writes tables,
``ml`` fits and explains models, ``plans`` composes them into batch jobs, and ``streaming`` updates
the same results incrementally as data arrives.
"""

__version__ = "0.1.0"
