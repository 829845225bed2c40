"""Split free text in any Unicode script into clauses and words."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_CLAUSE_DELIMITER_PATTERN = r"[;!?()\r\n。、！？]+|[.,:](?![0-9])"


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def split_clauses(text: Column | str) -> Column:
    """Split text on punctuation and line breaks, keeping numbers such as 2.4 intact."""
    return F.split(text, _CLAUSE_DELIMITER_PATTERN)
