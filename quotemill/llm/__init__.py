"""Operators that turn raw text into training data for language models.

Nothing else in the library depends on this package. Operators select only the columns they need, so extra input
columns cannot cause name collisions; operators that preserve their input columns say so in their docstrings.
Texts are never truncated, and empty input produces an empty result with the same schema as usual.
"""

from quotemill.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
