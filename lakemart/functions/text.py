"""Text helpers: Unicode-aware trimming and column-name normalisation."""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.isspace() accepts (tabs, line breaks, U+00A0,
# the U+2000 block, ...). Spark's trim() removes only ASCII spaces, so the
# set is passed to btrim explicitly. Derived by rule, not listed by hand.
UNICODE_WHITESPACE = "".join(
    chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
)


def trim_unicode(col: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; blank text becomes ''."""
    col = F.col(col) if isinstance(col, str) else col
    return F.btrim(col, F.lit(UNICODE_WHITESPACE))


def normalize_name(name: str) -> str:
    """Trim, lower-case, and turn each single space or hyphen into '_'.

    ``' Order-Item  ID '`` becomes ``'order_item__id'``: two spaces give two
    underscores.
    """
    return name.strip().lower().replace(" ", "_").replace("-", "_")


# Accented letters and the base letters they fold to, position by position.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñýÿÁÀÂÃÄÅÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑÝ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucnyyAAAAAAEEEEIIIIOOOOOUUUUCNY"


def fold_accents(col: Column | str) -> Column:
    """Lower-case and strip the accents of Latin letters (``São`` -> ``sao``)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(col), ACCENTED, UNACCENTED)
