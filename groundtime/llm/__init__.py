"""Text corpus preparation for language model training.

Each module implements one DataFrame-to-DataFrame operator, and ``jobs`` applies them to a directory
of tables. Nothing else in the library depends on this package.
"""

from groundtime.session import register_pickle_by_value

register_pickle_by_value(__name__)
