"""Format and parse labels of the form `quantity (unit)`."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, translate, when

_LABEL_PATTERN = r"(?s)\A(.*) \((.*)\)\z"


def format_label(quantity: str, unit: str) -> str:
    return f"{quantity} ({unit})" if unit else quantity


def extract_quantity(label: Column) -> Column:
    """Return the text before the trailing parentheses, or the whole label if it has no unit."""
    return when(
        label.rlike(_LABEL_PATTERN), regexp_extract(label, _LABEL_PATTERN, 1)
    ).otherwise(label)


def extract_unit(label: Column) -> Column:
    """Return the unit in the trailing parentheses, or an empty string if there is none."""
    return regexp_extract(label, _LABEL_PATTERN, 2)


def ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
