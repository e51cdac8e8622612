"""DataFrame transformations, independent of storage paths and file formats.

Operators share these schemas:

* *counts*: ``(day, term, n)``. A null term is a placeholder marking that the day had input, so a
  day whose terms are all filtered out is retained with zero counts.
* *series*: ``(day, value)``. A *labelled* series also has ``label``, the next reported value.
* *examples*: labelled days with a ``features`` array, plus ``is_test`` after the train/test split.
* *predictions*: examples with a ``prediction``.

Operators that accept ``by`` run per group of those columns, for example per area. Without ``by``
their windows are unpartitioned, so these operators require input that is already aggregated to
one row per day.
"""
