"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing.

The rest of the library doesn't depend on this package. See ``README.md`` in this directory for usage.
"""

from tillcast.session import register_pickle_by_value

register_pickle_by_value(__name__)
