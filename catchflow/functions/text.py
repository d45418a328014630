"""Text clean-up and code repairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming extract fields.
WHITESPACE = " \t\n\r\f\u000b"

# Text that an extract uses for a missing value.
MISSING_TEXT = "NA"


def blank_to_null(value: Column | str, trim: bool = False) -> Column:
    """Empty text and the literal ``NA`` become null; optionally trim first."""
    value = F.col(value) if isinstance(value, str) else value
    if trim:
        value = F.trim(value, F.lit(WHITESPACE))
    return F.when(value.isin("", MISSING_TEXT), F.lit(None).cast("string")).otherwise(value)


def _label_pieces(label: Column) -> Column:
    return F.split(label, "[(]")


def label_part_a(label: Column | str) -> Column:
    """Text before the first '(' of a zone label, or the whole label; not trimmed."""
    label = F.col(label) if isinstance(label, str) else label
    return F.get(_label_pieces(label), 0)


def label_part_b(label: Column | str) -> Column:
    """Text after the first '(' up to the next '(' with every ')' removed.

    Null when the label has no '('.  ``'Guam (USA)'`` gives ``'USA'`` and
    ``'a (b) (c)'`` gives ``'b '``.
    """
    label = F.col(label) if isinstance(label, str) else label
    return F.regexp_replace(F.get(_label_pieces(label), 1), "[)]", "")


def pad_hs6(hs6: Column | str) -> Column:
    """Restore the leading zero of a product code that lost it.

    Only a code exactly five characters long is padded; shorter or longer
    malformed codes are left alone rather than truncated or over-padded.
    """
    hs6 = F.col(hs6) if isinstance(hs6, str) else hs6
    return F.when(F.char_length(hs6) == 5, F.concat(F.lit("0"), hs6)).otherwise(hs6)


def format_hs_version(version: Column | str) -> Column:
    """Code-list revision as ``HSnn``: pad one-character values, then prefix ``HS``.

    Values already carrying the prefix get it again (``HS12`` -> ``HSHS12``);
    a missing revision stays missing.
    """
    version = F.col(version) if isinstance(version, str) else version
    padded = F.when(F.char_length(version) == 1, F.concat(F.lit("0"), version)).otherwise(version)
    return F.concat(F.lit("HS"), padded)
