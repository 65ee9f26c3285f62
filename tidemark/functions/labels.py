"""Label sets, the ``map<string,string>`` that names a metric series or an alert."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.numeric import as_column

PLACEHOLDER_PATTERN = r"\{([^{}]+)\}"


def label(labels: Column | str, name: Column | str) -> Column:
    """Return the value of a label, or an empty string if it is missing."""
    return F.coalesce(F.try_element_at(labels, F.lit(name)), F.lit(""))


def drop_label(labels: Column | str, name: str) -> Column:
    """Remove one label from the label set."""
    return F.map_filter(labels, lambda key, _: key != name)


def has_labels(labels: Column | str, required: Column | str) -> Column:
    """Check whether the label set contains every entry of ``required``."""
    return F.size(F.array_except(F.map_entries(required), F.map_entries(labels))) == 0


def sorted_labels(labels: Column | str) -> Column:
    """Return the entries sorted by name. Unlike a map, they can be compared, grouped and hashed."""
    return F.sort_array(F.map_entries(labels))


def format_labels(labels: Column | str) -> Column:
    """Format labels as comma-separated ``name=value`` pairs, sorted by name."""
    pairs = F.transform(
        sorted_labels(labels), lambda e: F.concat_ws("=", e["key"], e["value"])
    )
    return F.concat_ws(",", pairs)


def fill_template(template: Column | str, labels: Column | str) -> Column:
    """Replace each ``{name}`` with that label's value. Substitution is not recursive."""
    template = as_column(template)
    literals = F.split(template, PLACEHOLDER_PATTERN)
    names = F.regexp_extract_all(template, F.lit(PLACEHOLDER_PATTERN))
    parts = F.zip_with(
        literals, names, lambda text, name: F.concat(text, label(labels, name))
    )
    return F.array_join(parts, "")
