"""Prepare a text corpus for language model training: filter, deduplicate, decontaminate, pack.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated.
- Other columns pass through, but an output column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
- Documents are ordered by ``doc_id``: a smaller id means an earlier document.
- Per-document operators return one row per input row. Cross-document operators return one row per
  ``doc_id`` (see ``documents.deduplicate_by_key``) and leave rows with a null id unchanged, since
  those rows cannot be referenced.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
