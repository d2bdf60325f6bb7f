"""Column expressions for parsing CSV files stored as strings (RFC 4180, with LF or CRLF).

Spark's CSV reader requires all files to share a header, and silently repairs malformed quoting.
Input files each have their own header and must be rejected if their quoting is malformed. All
quantifiers are possessive, so matching takes linear time and constant stack space for any file size.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"

# An escaped (doubled) quote matches as the end of one quoted segment and the start of the next.
_QUOTED = r'(?:"[^"]*+")++'
_WELL_QUOTED = rf'\A(?:[^"]++|(?<![^,\n]){_QUOTED}(?=,|\r?\n|\z))*+\z'
_RECORD = rf'(?:[^"\r\n]++|{_QUOTED}|\r(?!\n))++'
_FIELD_AND_COMMA = rf"({_QUOTED}|[^,]*+),"
_ONLY_EMPTY_LINES = r"\A(?:\r?\n)*+\z"


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a single leading byte order mark, if present."""
    return F.when(
        text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2))
    ).otherwise(text)


def is_blank(text: Column) -> Column:
    """Check whether the text is null or contains only empty lines."""
    return text.isNull() | text.rlike(_ONLY_EMPTY_LINES)


def is_well_quoted(text: Column) -> Column:
    """Check whether every quote opens a field, closes one, or is escaped by doubling inside one."""
    return text.rlike(_WELL_QUOTED)


def split_records(text: Column) -> Column:
    """Split a validly quoted file into records, dropping line terminators and empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def split_values(record: Column) -> Column:
    """Split a validly quoted record into values. Most records are unquoted and only need a plain split."""
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )
    return F.when(record.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(field: Column) -> Column:
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
