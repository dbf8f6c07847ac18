"""Text preprocessing for LLM training: extraction, filtering, deduplication, search, tokenization and packing.

Nothing else in `airmart` depends on this package.
"""

from airmart.session import pickle_module_by_value

pickle_module_by_value(__name__)
