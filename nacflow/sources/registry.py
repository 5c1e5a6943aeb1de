"""IEEE OUI registry text to a lookup table of OUI -> organization.

Registry entries come in pairs (``XX-XX-XX (hex) Org`` then
``XXXXXX (base 16) Org``); only the ``(base 16)`` lines are read.  When an
OUI is listed twice, the later line (higher line number) wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE16_LINE = r"([0-9A-Fa-f]{6})[ \t]*\(base 16\)(.*)$"


def parse_registry(lines: DataFrame) -> DataFrame:
    """(line_no, line) rows to one (oui, organization) row per OUI.

    A partial aggregate (``max_by`` on line number) resolves duplicates, so the
    parse scales with the registry size and needs no ordering of the file.
    """
    entries = lines.filter(F.col("line").contains("(base 16)")).select(
        "line_no",
        F.upper(F.regexp_extract("line", BASE16_LINE, 1)).alias("oui"),
        F.regexp_replace(F.regexp_extract("line", BASE16_LINE, 2), r"^\s+|\s+$", "").alias("organization"),
    ).filter(F.col("oui") != "")
    return entries.groupBy("oui").agg(F.max_by("organization", "line_no").alias("organization"))


REGISTRY_SQL = """
SELECT upper(regexp_extract(line, '([0-9A-Fa-f]{6})[ \\t]*\\(base 16\\)(.*)$', 1)) AS oui,
       arg_max(regexp_replace(regexp_extract(line, '([0-9A-Fa-f]{6})[ \\t]*\\(base 16\\)(.*)$', 2),
                              '^\\s+|\\s+$', '', 'g'), line_no) AS organization
FROM oui_registry WHERE contains(line, '(base 16)')
GROUP BY 1
"""
