"""File path and URL expressions. No trimming, decoding or case normalization is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CSV_SUFFIX = ".csv"


def is_csv(path: Column) -> Column:
    """Check whether the path ends in ``.csv`` (case-sensitive)."""
    return path.endswith(CSV_SUFFIX)


def base_name(path: Column) -> Column:
    """Return the text after the last slash, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def extension(path: Column) -> Column:
    """Return the last extension, including its dot, or an empty string. Leading dots in the name are ignored."""
    name = F.ltrim(base_name(path), F.lit("."))
    return F.when(
        name.contains("."), F.concat(F.lit("."), F.substring_index(name, ".", -1))
    ).otherwise("")


def stem(path: Column) -> Column:
    """Return the base name without its extension."""
    name = base_name(path)
    return F.left(name, F.length(name) - F.length(extension(path)))


def url_name(url: Column) -> Column:
    """Return the base name of a URL, excluding the query string and fragment."""
    return base_name(F.substring_index(F.substring_index(url, "?", 1), "#", 1))
