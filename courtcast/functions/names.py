"""Player-name identity.

Box scores and slates spell names differently ("J.J. Barea", "JJ Barea",
"Kelly Oubre Jr.").  The normalised name is the only player identity used
for joins and history, so it must be computed the same way everywhere:

1. lower-case (Unicode rules),
2. delete ASCII punctuation and the plain space U+0020 (tabs, other
   whitespace and accented letters stay),
3. rewrite whole values found in an alias table.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings that still differ between sources after steps 1-2, mapped to the
# spelling used for history: (normalised spelling, canonical spelling).
DEFAULT_ALIASES: dict[str, str] = {
    "nenehilario": "nene",
    "lucrichardmbahamoute": "lucmbahamoute",
    "louwilliams": "louiswilliams",
    "kellyoubrejr": "kellyoubre",
    "jjbarea": "josejuanbarea",
}

# The 32 ASCII punctuation characters plus the plain space.
DELETED_CHARACTERS = string.punctuation + " "


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def strip_name(raw: Column | str) -> Column:
    """Steps 1-2: lower-case, drop ASCII punctuation and plain spaces."""
    return F.translate(F.lower(_as_column(raw)), DELETED_CHARACTERS, "")


def apply_aliases(
    stripped: Column | str, aliases: Mapping[str, str] | None = None
) -> Column:
    """Step 3: replace whole values listed in ``aliases``; others pass."""
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    col = _as_column(stripped)
    if not aliases:
        return col
    lookup = F.create_map(
        *[F.lit(v) for pair in sorted(aliases.items()) for v in pair]
    )
    return F.coalesce(F.try_element_at(lookup, col), col)


def norm_name(raw: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Normalised identity name of a raw spelling; null stays null."""
    return apply_aliases(strip_name(raw), aliases)


def full_name(first: Column | str = "first_name", last: Column | str = "last_name") -> Column:
    """``first || ' ' || last`` as a slate writes a player's name."""
    return F.concat(_as_column(first), F.lit(" "), _as_column(last))


def is_blank(raw: Column | str) -> Column:
    """True for names that are empty after trimming plain spaces."""
    return F.trim(_as_column(raw)) == F.lit("")


def norm_name_py(raw: str | None, aliases: Mapping[str, str] | None = None) -> str | None:
    """The same normalisation for plain Python strings (tests, small lookups)."""
    if raw is None:
        return None
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    stripped = raw.lower().translate({ord(c): None for c in DELETED_CHARACTERS})
    return aliases.get(stripped, stripped)
