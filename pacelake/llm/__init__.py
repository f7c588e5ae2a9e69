"""Text preparation for language-model training: filtering, scoring, deduplication, search and packing.

Documents are rows with `doc_id` and `text`. Throughout the package, null text is treated as empty and invalid UTF-8
is replaced. The `drop_*` functions return the retained rows unchanged, regardless of their other column names.
"""

from pacelake.session import register_pickle_by_value

register_pickle_by_value(__name__)
