"""URL parsing helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import instr, lit, replace, substr, substring_index, when


def extract_domain(url: Column) -> Column:
    """Extract the text between the first ``//`` and the next ``/``, removing every ``www.``.

    Case, port and user info are preserved, so ``parse_url`` is not a substitute. Returns null for
    a URL without ``//`` and an empty string for ``file:///a.txt``.
    """
    separator_pos = instr(url, "//")
    host = substring_index(substr(url, separator_pos + 2), "/", 1)
    return when(separator_pos > 0, replace(host, lit("www.")))
