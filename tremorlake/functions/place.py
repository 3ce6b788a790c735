"""Parsing of the feed's free-text place into distance, direction, locality and region.

Places read like ``12 km NNW of Alder, Testland`` or are a bare region name.
Unicode normalization (NFC) has no built-in Spark function, so it runs as an
Arrow-batched pandas UDF; everything else is built-in regular expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# digits, ' km ', one to three compass letters, ' of ', locality, ', ', region
_PLACE = r"^(\d+) (?i:km) ((?i:[NESW]{1,3})) (?i:of) (.*?), (.*)$"


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form of each text (NULL stays NULL)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_place(place: Column) -> Column:
    """NFC form, trimmed, with runs of white space made one blank."""
    return F.trim(F.regexp_replace(nfc(place), r"\s+", " "))


def place_parts(place: Column) -> dict[str, Column]:
    """Columns distance_km, direction, locality, region and region_key of a place."""
    s = clean_place(place)
    matched = s.rlike(_PLACE)
    after_comma = F.when(
        F.instr(s, ", ") > 0, F.substring(s, F.instr(s, ", ") + 2, 1 << 30)
    ).otherwise(s)
    region = F.when(matched, F.regexp_extract(s, _PLACE, 4)).otherwise(after_comma)
    return {
        "distance_km": F.when(matched, F.regexp_extract(s, _PLACE, 1).cast("int")),
        "direction": F.when(matched, F.upper(F.regexp_extract(s, _PLACE, 2))),
        "locality": F.when(matched, F.regexp_extract(s, _PLACE, 3)),
        "region": region,
        "region_key": F.lower(region),
    }


def region_key(place: Column) -> Column:
    """Normalized region key of a place; NULL place gives NULL."""
    return place_parts(place)["region_key"]
