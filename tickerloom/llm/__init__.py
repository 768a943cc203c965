"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. They read
only the columns they reference explicitly, so other columns can have any name. Operators that
filter or repeat documents pass all columns through unchanged.
"""

from tickerloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
