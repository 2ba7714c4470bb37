"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with a `text` column. Cross-document operators also require
an integer `doc_id`. `queries` applies them to the tables in a data directory. Nothing else in the
library depends on this package.
"""

from dockcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
