"""Masking rules for personal data, as Column expressions.

These produce the values an ordinary role sees; administrators see stored
values.  They shape a dataset for a role and are not a security boundary:
anyone who can read the underlying files can bypass them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The replacement text of masked values.
MASK_TEXT = "**~MASKED~**"

#: Roles that see stored values (compared upper-cased).
EXEMPT_ROLES = ("SYSADMIN", "ACCOUNTADMIN")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def mask_name(col: Column | str) -> Column:
    """Any value, NULL included, becomes the mask text."""
    return F.lit(MASK_TEXT).cast("string")


def mask_phone(col: Column | str) -> Column:
    """First three characters, then '-***-****'; NULL stays NULL."""
    c = _c(col)
    return F.concat(F.left(c, F.lit(3)), F.lit("-***-****"))


def mask_email(col: Column | str) -> Column:
    """Mask text, '@', then the text after the last '@' (all of it if none).

    A value without '@' therefore comes through whole after the prefix.
    NULL stays NULL.
    """
    c = _c(col)
    return F.concat(F.lit(MASK_TEXT + "@"), F.split_part(c, F.lit("@"), F.lit(-1)))


#: Masking rule per tag name.
MASKS = {
    "pii_name_tag": mask_name,
    "pii_phone_number_tag": mask_phone,
    "pii_email_tag": mask_email,
}


def is_exempt(role: str) -> bool:
    return role.upper() in EXEMPT_ROLES
