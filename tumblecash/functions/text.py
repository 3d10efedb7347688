"""Upper-casing of text, as Spark expressions.

Text is upper-cased under Spark's ``UNICODE`` collation, which applies the
full Unicode uppercase mapping whatever the JVM's language: one character may become several (``ß`` to
``SS``, ``ﬁ`` to ``FI``), ``ı`` and ``i`` give ``I``, final sigma gives
``Σ``, title-case digraphs give their capital form, and characters with no
uppercase form (digits, CJK, emoji, combining marks) stay in place.  Nothing
is trimmed or normalised.  A null stays null rather than raising, which is
the one intended difference from upper-casing a plain object field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def upper_text(col: Column | str) -> Column:
    """Full Unicode upper case of a string column; null stays null."""
    text = F.col(col) if isinstance(col, str) else col
    return F.upper(F.collate(text, "UNICODE")).cast("string")
