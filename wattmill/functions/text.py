"""String expressions for redacting secrets and normalizing names."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def redact_keys(text: Column | str) -> Column:
    """Replace each ``api_key=`` value, up to the next ``&`` or whitespace, with ``***``."""
    return F.regexp_replace(text, r"api_key=[^&\s]*", "api_key=***")


def comparable_name(name: Column | str) -> Column:
    """Trim and lowercase a name, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))
