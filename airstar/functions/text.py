"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with the Unicode White_Space property: space, tab, newline,
# carriage return, no-break space, the typographic spaces and the like. Spark's trim removes
# only the ASCII space, so a Java regular expression does the work instead.
_EDGE_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove surrounding Unicode white space; keep case, inner spaces and Unicode form."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, _EDGE_WHITE_SPACE, "")
