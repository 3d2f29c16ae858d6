"""Text corpus preparation for language model training: filtering, deduplication, mixing, formatting and packing.

Nothing else in the library depends on this package.
"""

from hourgrid.session import register_module_by_value

register_module_by_value(__name__)
