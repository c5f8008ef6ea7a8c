"""Feature preparation, forest and neural network training, and prediction explanations.

A fitted model's ``predict`` takes a DataFrame with an array column ``features`` and returns the
remaining columns plus ``predicted_s``.
"""

from groundtime.session import register_pickle_by_value

FEATURES_COL = "features"

register_pickle_by_value(__name__)
