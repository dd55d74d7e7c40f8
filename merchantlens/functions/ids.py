"""Company and person ids.

A company document is 14 digits: an 8-digit root, a 4-digit branch
(``0001`` is the head office) and two check digits.  Ids are always text;
sources that stored them as numbers lost leading zeros, so ids shorter than
the full width are left-padded before slicing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_WIDTH = 14
ROOT_WIDTH = 8

# Weights of the two company-id check digits, over the first 12 and 13 digits.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_left(c, width: int) -> Column:
    """Left-pad with '0' up to ``width``; longer text is kept whole (lpad alone would cut it)."""
    c = _col(c)
    return F.when(F.length(c) < width, F.lpad(c, width, "0")).otherwise(c)


def canonical_document(c) -> Column:
    return pad_left(c, DOCUMENT_WIDTH)


def canonical_root(c) -> Column:
    return pad_left(c, ROOT_WIDTH)


def root_of(document) -> Column:
    """First 8 characters of a (canonical) document."""
    return F.substring(_col(document), 1, ROOT_WIDTH)


def branch_of(document) -> Column:
    return F.substring(_col(document), 9, 4)


def is_head_office(document) -> Column:
    """Characters 9-12 equal '0001'."""
    return branch_of(document) == F.lit("0001")


def _check_digit(digits: Column, weights) -> Column:
    total = None
    for i, w in enumerate(weights):
        term = F.substring(digits, i + 1, 1).cast("int") * F.lit(w)
        total = term if total is None else total + term
    rem = F.pmod(total, F.lit(11))
    return F.when(rem < 2, F.lit(0)).otherwise(F.lit(11) - rem)


def valid_company_id(c) -> Column:
    """True when ``c`` is 14 digits and both trailing check digits follow the company-id rule."""
    c = _col(c)
    shaped = c.rlike("^[0-9]{14}$")
    d1 = _check_digit(c, FIRST_CHECK_WEIGHTS)
    d2 = _check_digit(c, SECOND_CHECK_WEIGHTS)
    ok = (d1 == F.substring(c, 13, 1).cast("int")) & (d2 == F.substring(c, 14, 1).cast("int"))
    return F.when(shaped, ok).otherwise(F.lit(False))
