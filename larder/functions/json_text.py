"""JSON text helpers.

Staging stores documents as canonical JSON: extended-JSON wrappers are
unwrapped (``{"$oid": s}`` becomes ``s``; ``{"$date": t}`` becomes ``t`` as
``yyyy-MM-dd HH:mm:ss``, cut to the second), keys are sorted at every level,
nulls are kept and non-ASCII text stays unescaped. The unwrapping is a pair of
JVM regular expressions; sorting comes from the variant encoding, whose object
keys are ordered.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.schemas import CORRUPT

# {"$oid": "<hex>"} -> "<hex>". A JSON string cannot contain an unescaped
# quote, so the pattern never matches inside string values.
_OID = r'\{\s*"\$oid"\s*:\s*("[^"\\]*(?:\\.[^"\\]*)*")\s*\}'
# {"$date": "2024-06-01T05:54:41.820Z"} -> "2024-06-01 05:54:41"
_DATE = r'\{\s*"\$date"\s*:\s*"(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})[^"]*"\s*\}'


def canonical_json(text: Column | str) -> Column:
    """Canonical JSON text of a document, or null when the text is not JSON."""
    col = F.col(text) if isinstance(text, str) else text
    unwrapped = F.regexp_replace(F.regexp_replace(col, _OID, "$1"), _DATE, '"$1 $2"')
    return F.to_json(F.try_parse_json(unwrapped))


def is_json(text: Column | str) -> Column:
    """True when the text parses as JSON."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_parse_json(col).isNotNull()


def decode(text: Column | str, schema: T.StructType) -> Column:
    """Parse JSON text with a declared schema in one pass.

    The schema must contain the ``_corrupt`` string field: it receives the
    text when the input is not a JSON object, so ``decoded._corrupt IS NULL``
    marks a good parse.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.from_json(col, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE"})


def decoded_ok(struct_col: Column) -> Column:
    """True when :func:`decode` produced a parsed object."""
    return struct_col.isNotNull() & struct_col[CORRUPT].isNull()
