"""Helpers for deriving column names from data values."""

import re
import unicodedata
from collections.abc import Iterable


def clean_name(name: str) -> str:
    """Convert to ASCII snake case with no leading digit: ``2nd Café`` becomes ``x2nd_cafe``."""
    decomposed = unicodedata.normalize("NFKD", name)
    unaccented = "".join(c for c in decomposed if not unicodedata.combining(c))
    spaced = re.sub("(?<=[a-z])(?=[A-Z])", " ", re.sub("['’]", "", unaccented))
    snake_name = "_".join(re.findall("[a-z0-9]+", spaced.lower()))
    return snake_name if snake_name[:1].isalpha() else f"x{snake_name}"


def unique_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Clean names and resolve collisions by appending ``_2``, ``_3`` and so on."""
    used = {name.lower() for name in taken}
    result = []
    for base_name in map(clean_name, names):
        name, suffix = base_name, 1
        while name in used:
            suffix += 1
            name = f"{base_name}_{suffix}"
        used.add(name)
        result.append(name)
    return result
