"""Prepare LLM training data from a text corpus: extraction, filtering, deduplication and packing.

The rest of the library does not depend on this subpackage.
"""

from probelake.parallel import register_pickle_by_value

register_pickle_by_value(__name__)
