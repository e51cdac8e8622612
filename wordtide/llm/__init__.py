"""Prepare a text corpus for training language models: filter, deduplicate, mix and tokenize it.

The rest of the library does not depend on this package. See ``README.md`` in this directory for
usage.
"""
