"""Incremental versions of the batch jobs, fed by streams or named batch deliveries.

Sensor data can arrive arbitrarily late, so no watermarks are used and late rows are never dropped.
"""
